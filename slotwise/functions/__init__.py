"""Column expressions: parsing, time arithmetic, exact rounding and rendering."""
