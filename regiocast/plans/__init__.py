"""The jobs. Each takes a session and the folder with the source tables, and returns a DataFrame."""
