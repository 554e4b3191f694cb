"""Scalar expression builders.

These functions take and return Spark SQL strings, for use with ``selectExpr`` or ``expr``. The tables have hundreds
of columns, and passing Spark one string per column is about 20 times faster than building each expression through
the ``Column`` API. The resulting query plans are identical.
"""
