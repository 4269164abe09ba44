"""Structured Streaming jobs.

They take the same arguments as the batch jobs, plus a `delivery` that specifies how rows arrive.
Each micro-batch is one commit to the store, so a job can be stopped at any time and restarted with
the same `store_dir`. A job returns its current result once the stream has been drained.
"""
