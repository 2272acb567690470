"""Row-level helpers, written as Spark SQL expressions so that they run in generated JVM code."""
