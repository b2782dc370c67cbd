"""Jobs: each reads the named tables of a data folder and returns a DataFrame."""
