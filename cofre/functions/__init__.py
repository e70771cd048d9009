"""Column expressions for money, time and text, using only Spark's built-in functions."""
