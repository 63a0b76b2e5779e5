"""Data quality checks: rule violations, referential integrity, missing rows and late arrivals."""
