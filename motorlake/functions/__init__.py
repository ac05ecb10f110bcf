"""Column expressions for months, money and text. All of them run inside the JVM."""
