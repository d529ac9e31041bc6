"""Text corpus preparation for language model training.

Nothing else in the library depends on this package. `jobs` applies each operator to a directory of
tables; the other modules define the operators, which take and return DataFrames.
"""
