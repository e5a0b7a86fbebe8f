"""Generic DataFrame operators: newest version per key, keyed merges, quality checks and rankings."""
