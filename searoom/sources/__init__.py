"""I/O for input tables, the CSV archive, persisted tables and shared scratch space."""
