"""Column expressions for log fields. They use only built-in functions so that they run in the JVM."""
