"""Column expressions shared by the operators, and NumPy helpers that run on executors."""
