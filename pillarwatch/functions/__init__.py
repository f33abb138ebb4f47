"""Column expressions and calendar helpers. Nothing here triggers a shuffle or a Spark job."""
