"""Data sources and sinks: files, JSON feeds, databases and stores."""
