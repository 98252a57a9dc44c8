"""Jobs: each reads the input tables of a dataset folder and returns a DataFrame."""
