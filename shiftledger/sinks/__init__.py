"""Writers: folder tables, partitioned result folders and relational databases."""
