"""Column expressions that run in the JVM and are independent of session configuration."""
