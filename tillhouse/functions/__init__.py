"""Column expressions for names, money, identifiers and string parsing. All run inside the JVM."""
