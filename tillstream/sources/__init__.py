"""Data sources: stored tables, text files, topics and the SQL catalog."""
