"""Parse, validate, generate and run load definitions."""
