"""Column expressions and column name helpers. Nothing in this package triggers a Spark job."""
