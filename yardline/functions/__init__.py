"""Column expressions: pure, built-in Spark functions that stay inside generated code."""
