"""Column-level helpers that stay inside Spark's JVM expressions."""
