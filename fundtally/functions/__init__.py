"""Column expressions for codes, dates, money and names."""
