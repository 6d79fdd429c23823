"""Data quality checks for the source and warehouse: post-load validation, rule audits and quarantines."""
