"""Column expressions for text cleaning, labels, timestamps, numbers and JSON."""
