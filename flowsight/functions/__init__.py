"""Column expressions: dates, numeric text, labels and JSON kinds."""
