"""Column-expression helpers; all of them stay inside Spark's generated code."""
