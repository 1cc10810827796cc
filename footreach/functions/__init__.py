"""Scalar functions that take and return Spark SQL expression strings, for use in ``selectExpr``."""
