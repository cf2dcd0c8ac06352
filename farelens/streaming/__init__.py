"""Structured Streaming jobs.

Each job has a ``start_*`` function, which takes a streaming DataFrame and an output folder, and a
``read_*`` function, which returns the job's output so far. Restarting a job with the same folder
resumes it without data loss or duplicates.
"""
