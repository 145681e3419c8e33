"""Booked expense analysis: spend totals, approximate statistics and audit checks on postings."""
