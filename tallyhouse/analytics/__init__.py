"""Reports and analyses. Each takes the sales tables and returns a DataFrame."""
