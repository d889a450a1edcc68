"""Readers and decoders.  Batch readers return plain DataFrames; stream
readers return streaming DataFrames with the same columns."""
