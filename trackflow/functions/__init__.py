"""Column expressions: decoding, encoding, batch clocks and deterministic ids."""
