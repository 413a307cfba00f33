"""I/O for landing zone JSON files, Parquet layouts, versioned tables and working directories."""
