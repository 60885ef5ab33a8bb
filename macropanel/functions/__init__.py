"""Column expressions for numbers, periods and text. All of them run inside the JVM."""
