"""Structured Streaming jobs that incrementally update tables and reports as files arrive.

Sales changes can arrive days late or be redelivered at any time, and each must be applied exactly
once. A watermark would drop late data, and a state store without one would grow unbounded. These
jobs therefore keep their state in partitioned tables alongside their output, and each micro-batch
reads only the partitions it affects.

The `sql` folder defines each job's expected final result in DuckDB SQL, which the tests check
the job's output against.
"""
