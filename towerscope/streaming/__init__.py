"""Structured Streaming jobs.  Each job is the batch operator applied to a
streaming DataFrame, plus a checkpointed sink; restarting a job with the same
checkpoint folder resumes where it stopped, without loss or repeats."""
