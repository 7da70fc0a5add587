"""Data quality reports: constraint violations, and issues that no constraint covers."""
