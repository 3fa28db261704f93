"""Native Spark expressions, built as Columns or SQL strings. None use Python UDFs."""
