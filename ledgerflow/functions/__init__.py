"""Column-level helpers, all built from Spark SQL functions (JVM side)."""
