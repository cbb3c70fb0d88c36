"""Column expressions for JSON envelopes, string keys, UTC time and type conversions."""
