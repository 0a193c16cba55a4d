"""Column expressions for geometry, map projection and name normalization. All of them run in the JVM."""
