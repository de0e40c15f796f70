"""Writers: files, partitions, versioned tables and published snapshots."""
