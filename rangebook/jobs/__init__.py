"""Batch jobs that write to a store and return a report of the run.

Each job takes a session, an export directory and ``output_dir``. Omitting ``output_dir`` performs
a dry run against a temporary store that is deleted when the application exits. Inputs are never
modified, and rerunning a job on the same store resumes where it stopped.
"""
