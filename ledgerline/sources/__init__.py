"""Reading and writing tables: raw scans with declared schemas, CSV loading, full, partitioned and snapshot writes."""
