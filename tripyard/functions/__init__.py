"""Column expressions shared by the operators: casts, keys and rounding."""
