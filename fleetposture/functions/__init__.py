"""Column expressions for the row-level rules. All use built-in Spark functions rather than Python UDFs."""
