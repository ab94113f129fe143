"""Column expressions used by the operators: time text, JSON, identifiers."""
