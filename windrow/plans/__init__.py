"""Load planning: date ranges, windows, splits, and windows missing from a store."""
