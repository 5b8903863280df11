"""Column builders: text normaliser, id and label expressions, calendar days."""
