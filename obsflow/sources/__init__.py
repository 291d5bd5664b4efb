"""Reading and writing tables: scans with format and options, CSV, clustered writes, literals."""
