"""Column expressions: scoring formulas, message and CSV parsing, text and date helpers."""
