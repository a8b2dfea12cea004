"""I/O for input tables, catalog files, stored tables and scratch space."""
