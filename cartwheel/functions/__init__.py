"""Column expressions shared by every layer (all built-in, JVM-side)."""
