"""Runnable batch jobs.

Every public function in these modules takes a session and an input folder, wires sources, operators
and sinks together, and returns a DataFrame. The `sql` folder contains equivalent DuckDB queries,
and the tests validate each job against its reference query.
"""
