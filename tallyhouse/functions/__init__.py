"""Column expressions for text, money, time and literals, using only Spark built-in functions."""
