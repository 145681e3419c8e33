"""Intermediate steps of the close, for tracing a reported figure back to its sources."""
