"""Structured Streaming jobs.

Each job takes any streaming DataFrame and an ``out_dir`` for its checkpoint and result tables. Calling it again with
the same folder resumes it without data loss or duplicates. If ``run_seconds`` is set, the job runs for that long, or
indefinitely with ``math.inf``; otherwise it processes all available data and stops.
"""
