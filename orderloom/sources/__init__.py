"""Data sources and sinks: topics, order files and catalog tables."""
