"""Column expressions: JSON field decoding, dates, money, labels and rendering."""
