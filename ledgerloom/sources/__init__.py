"""I/O for input tables, source CSV files, the warehouse and scratch storage."""
