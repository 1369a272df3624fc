"""Readers and writers for input tables, message topics, trip files and persisted state."""
