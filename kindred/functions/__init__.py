"""Column expressions: number and date parsing, similarity formulas and score statistics."""
