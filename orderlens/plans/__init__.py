"""Jobs: each reads a folder of tables and returns or stores a result."""
