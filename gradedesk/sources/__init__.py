"""Readers and writers for input tables, landing folders, CSV uploads and stored tables."""
