"""Runnable batch jobs, which wire operators to tables.

Every job takes a session and `input_dir`, and returns its result as a DataFrame.

`store_dir` names the store that holds the gateway's state. A job reads from it what earlier jobs
left there, and commits its own changes to it in one step. `output_dir` names the folder for the
files that a job exports. Where either is left out, a new shared folder is used.
"""
