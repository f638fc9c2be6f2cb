"""Column expressions and conversion helpers for vectorised UDFs."""
