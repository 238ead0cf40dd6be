"""Data quality reports on missing values, duplicates, orphan records and inconsistent labels."""
