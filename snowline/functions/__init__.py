"""Column expressions for dates, labels, numbers and HTML text."""
