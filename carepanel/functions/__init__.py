"""Spark SQL expression builders.

Every helper takes and returns Spark SQL expression strings for use with ``selectExpr``, ``where``,
``F.expr`` or ``spark.sql``. The expressions run entirely in the JVM and return null on invalid
input instead of raising.
"""
