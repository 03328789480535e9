"""Column expressions. All use Spark's built-in functions, so they run inside the JVM."""
