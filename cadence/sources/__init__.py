"""Reading and writing feeds and tables: raw files, keyed records and stored tables."""
