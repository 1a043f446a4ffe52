"""Column expressions for text, numbers and vectors."""
