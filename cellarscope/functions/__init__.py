"""Column expressions for time, text, JSON and brewing calculations."""
