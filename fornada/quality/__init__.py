"""Data quality checks that return violating rows, since Parquet does not enforce constraints."""
