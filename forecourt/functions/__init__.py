"""Column-to-Column functions. All are built from Spark expressions and run in the JVM."""
