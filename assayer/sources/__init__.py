"""I/O for input tables, JSON Lines logs, persisted tables and scratch storage."""
