"""Column expressions: strict number parsing, missing-value text, rounding and floors."""
