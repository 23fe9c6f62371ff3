"""Column expressions and rule definitions shared by the operators."""
