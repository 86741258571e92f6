"""Batch jobs that compose operators and write the results to tables and streams.

Jobs are idempotent per ``run_id``. Restarting with the same ID skips completed steps and writes no
duplicates; a new ID starts a new run.
"""
