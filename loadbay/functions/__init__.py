"""Column expressions and helpers for naming, field parsing, casting and cell formatting."""
