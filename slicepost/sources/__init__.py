"""Table definitions and the storage layer for reading and writing tables."""
