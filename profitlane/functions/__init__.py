"""Column expressions: cell cleaning, locale parsing and fingerprints."""
