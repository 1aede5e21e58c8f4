"""Column expressions. They use Spark's built-in functions only, so they run in the JVM."""
