"""I/O for input tables, CSV files, stored tables, models and scratch space."""
