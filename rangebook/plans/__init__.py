"""Read-only queries. Each takes a session and a source and returns a DataFrame.

A source is an export directory, a store directory or an open ``Database``. For an export, rows
are deduplicated and the grading rules are applied on read.
"""
