"""Column expressions: every one is a built-in Spark SQL expression, so
the work stays inside whole-stage code generation."""
