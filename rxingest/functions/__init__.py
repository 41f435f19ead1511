"""Column expressions: payload decoding, keys and signatures, time handling."""
