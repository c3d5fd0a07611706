"""Predefined queries over the appeal tables in a data folder."""
