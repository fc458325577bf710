"""Column expressions: number and time parsing, word splitting, hashing."""
