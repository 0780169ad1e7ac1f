"""Scalar functions that build Spark SQL expression strings from column names or expressions.

Strings work in ``selectExpr``, ``where``, ``F.expr`` and full SQL statements, and a long
expression reaches the JVM in one call instead of one call per operator.
"""
