"""Column expressions for text, time, money and the CSV record format."""
