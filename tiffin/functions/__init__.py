"""Column expressions for JSON, timestamps, money and keys. All of them run inside the JVM."""
