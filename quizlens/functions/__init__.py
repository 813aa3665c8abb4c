"""Column expressions shared by the operators: time conversion, text normalisation, statistics."""
