"""Analytical queries over ratings and movies, each a function from input DataFrames to a result DataFrame."""
