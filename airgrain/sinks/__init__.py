"""Writers: the date-partitioned lake, landed datasets, catalog tables and run snapshots."""
