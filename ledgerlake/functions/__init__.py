"""Column expressions shared by the operators: rounding, parsing, labels and period ranks."""
