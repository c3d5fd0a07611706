"""Operators over student score records."""
