"""Monthly close jobs: the appropriation report, supporting extracts and exports."""
