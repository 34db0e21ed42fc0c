"""Column expressions and SQL snippets. All of them run inside the JVM."""
