"""Column expressions for parsing numbers, timestamps, delimited text and JSON. All of them run in the JVM."""
