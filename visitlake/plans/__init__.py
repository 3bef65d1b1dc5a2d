"""Whole jobs over the layer tables, each returning a DataFrame."""
