"""Row-level expressions. All of them run in the JVM."""
