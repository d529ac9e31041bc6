"""Column expressions shared by all jobs. Each is made of built-in functions only."""
