"""Scalar functions.

Most take SQL expression strings and return one built from Spark's built-in functions. They compose through string
formatting and work with `selectExpr`, `where`, `expr` and `spark.sql`. Functions that take bytes run on executors.
"""
