"""Column expressions (no Python UDFs): text, money, time and labels."""
