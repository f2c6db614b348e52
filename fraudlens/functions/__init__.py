"""Column expressions: the CSV line grammar, strict typed conversions, keys and distances."""
