"""Column expressions: parsing, grid arithmetic, local time and formatting.

Each function takes and returns ``pyspark.sql.Column`` objects built only
from Spark's built-in expressions, so they run inside whole-stage code
generation and never call back into Python.
"""
