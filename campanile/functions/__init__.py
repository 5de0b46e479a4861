"""Column expressions. All of them stay inside Spark's JVM expression engine."""
