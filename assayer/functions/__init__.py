"""Column expressions, all of which run inside the JVM, and a few DataFrame helpers."""
