"""Read raw tables and write tables, reports and metadata on any Hadoop-compatible file system."""
