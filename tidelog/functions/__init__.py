"""Column expressions for revisions, IDs, JSON and timestamps. All of them run inside the JVM."""
