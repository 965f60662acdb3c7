"""I/O for input tables, JSON Lines files, published results and scratch space."""
