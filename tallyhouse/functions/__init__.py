"""Column expressions shared by all jobs. They use only Spark built-in functions, so they run in the JVM."""
