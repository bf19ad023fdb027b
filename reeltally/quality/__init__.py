"""Data quality checks for issues in the ratings and the catalog that affect the dashboard."""
