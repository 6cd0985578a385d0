"""Column expressions for dates, load windows, CSV parsing and numbers."""
