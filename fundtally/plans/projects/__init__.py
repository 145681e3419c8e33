"""Appropriated revenue per project: consolidated amounts, allocations and what-if analysis."""
