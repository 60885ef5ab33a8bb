"""Storage for output and intermediate tables on any Hadoop-compatible file system."""
