"""Column expressions: JSON decoding and encoding, the promotion rules, UTC dates."""
