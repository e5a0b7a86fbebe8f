"""Column expressions (cleaners, key extraction, display) and the HTML reading pass."""
