"""Column functions built from native Spark expressions that run in the JVM."""
