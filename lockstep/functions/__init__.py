"""Column logic as Spark SQL expressions.

Each function takes SQL expression strings, usually column names, and returns a SQL expression string. The
results are composable, run in the JVM, and work in ``selectExpr``, ``where`` and ``spark.sql``.

Spark inlines an expression into every filter that references it. The date, number and name parsers therefore
reference their input only once; ``nullif`` or ``CASE`` would double the regex matching at each nesting level.
"""
