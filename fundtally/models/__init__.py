"""Machine learning jobs on ledger data: rule suggestions, forecasting, spending patterns and anomaly detection."""
