"""Operators over support appeals."""
