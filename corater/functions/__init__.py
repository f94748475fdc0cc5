"""Column expressions, and NumPy and Arrow routines that run on executors."""
