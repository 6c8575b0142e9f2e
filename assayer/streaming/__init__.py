"""Structured Streaming jobs. Each `start_*` returns a query that can be stopped and resumed."""
