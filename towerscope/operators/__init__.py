"""DataFrame -> DataFrame jobs.  They take and return DataFrames, never
collect rows, and work on batch input; the ones marked stream-safe also work
on streaming DataFrames."""
