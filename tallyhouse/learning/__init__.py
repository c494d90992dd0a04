"""Machine learning models trained on the expense tables."""
