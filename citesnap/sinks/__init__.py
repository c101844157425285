"""Writers for stored tables: partitioned snapshots, archives, analytics tables and append-only logs."""
