"""Column expressions for parsing raw strings, monetary arithmetic, calendar labels and JSON access."""
