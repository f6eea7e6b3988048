"""Column expressions: scalar conversions and aggregates, all evaluated in the JVM."""
