"""Column expressions, all built from Spark SQL functions (no Python UDFs)."""
