"""Data quality checks on delivered data and audits of the cleaning results."""
