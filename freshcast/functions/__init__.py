"""Column expressions: number parsing, prediction post-processing and legacy text forms."""
