"""Restartable, incremental loading of saved pages with Structured Streaming."""
