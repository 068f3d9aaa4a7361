"""Readers and writers: tables, CSV, JSON lines, databases and versioned outputs."""
