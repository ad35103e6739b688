"""Column expressions: JSON shape and field casting, time arithmetic, messages."""
