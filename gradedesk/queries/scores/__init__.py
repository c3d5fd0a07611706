"""Predefined queries over the score tables in a data folder."""
