"""Scalar expression helpers.

Most take and return Spark SQL expression strings, so they work in `selectExpr`, `where`, `F.expr` and `spark.sql`,
and Spark receives a whole expression in one call instead of one call per operator.
"""
