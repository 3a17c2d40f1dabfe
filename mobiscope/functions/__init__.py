"""Column expressions shared by every job; all of them run inside the JVM."""
