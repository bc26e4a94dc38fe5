"""Column expressions: field parsing, exact money and time keys."""
