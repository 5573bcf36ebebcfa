"""Column expressions: pure ``Column -> Column`` builders, all JVM-side."""
