"""Column expressions for strings, dates, type casts, the warehouse layout and SQL parsing."""
