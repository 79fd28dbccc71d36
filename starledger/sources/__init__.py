"""I/O for input tables, committed tables, CSV folders and shared scratch space."""
