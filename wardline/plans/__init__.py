"""The reports, checks and receiver rules, each a function from DataFrames to a DataFrame."""
