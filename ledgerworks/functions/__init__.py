"""Column expressions shared by the operators: exact rounding, dates, tariffs."""
