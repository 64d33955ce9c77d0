"""Event sources: stored tables, file-based feeds and a message broker."""
