"""Column expressions, and NumPy helpers that process a single batch within a task."""
