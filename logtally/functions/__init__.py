"""Column expressions: everything here is built from ``pyspark.sql.functions`` and stays
inside whole-stage code generation."""
