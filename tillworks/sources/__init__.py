"""Storage I/O for landing CSV files, input tables, the warehouse and scratch space."""
