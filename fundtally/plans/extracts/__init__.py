"""Source data extracts and pre-close validation checks."""
