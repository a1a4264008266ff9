"""Spark SQL expression builders. All expressions run in the JVM, without Python UDFs."""
