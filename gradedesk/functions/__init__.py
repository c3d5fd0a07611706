"""Column expressions for parsing, field validation, rounding and labels."""
