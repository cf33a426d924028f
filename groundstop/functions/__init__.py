"""Column expressions made of built-in functions. None of them raises on bad data."""
