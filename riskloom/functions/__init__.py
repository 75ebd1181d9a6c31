"""Column expressions: each maps columns of one row to a new column and stays in the JVM."""
