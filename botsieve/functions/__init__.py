"""Column expressions for timestamp arithmetic, the wire format, IP addresses and bot rules."""
