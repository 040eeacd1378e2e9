"""Readers and writers: project tables, landing folders, text sinks, versioned tables."""
