"""Writers: versioned tables, partitioned appends, CSV exports and raw landings."""
