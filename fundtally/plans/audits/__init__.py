"""Data quality audits that explain why an amount is double-counted, dropped or missing a funding rule."""
