"""Column expressions: literals, money, code mappings, billing periods and text."""
