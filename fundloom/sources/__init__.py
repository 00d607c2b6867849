"""Table schemas, readers for tables and landed files, and the warehouse that jobs write to."""
