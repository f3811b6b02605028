"""Column-level SQL expression builders.

These take and return Spark SQL strings for use in ``selectExpr`` or ``F.expr``, so a table with hundreds of columns
needs one JVM call rather than thousands. Use ``quoted`` to escape column names that contain special characters.
"""
