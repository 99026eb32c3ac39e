"""Column-expression helpers: parsing, text, dates and exact rounding.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""
