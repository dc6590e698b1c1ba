"""Column expressions, document struct builders and text normalisation."""
