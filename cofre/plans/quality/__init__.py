"""Data quality tests and handling of the rows and tables that fail them."""
