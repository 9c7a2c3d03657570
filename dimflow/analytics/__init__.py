"""Read-only analytics that explain the report's figures and detect data quality issues that constraints miss."""
