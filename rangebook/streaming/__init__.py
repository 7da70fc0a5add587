"""Structured Streaming jobs that incrementally update stored tables as files arrive in an export.

Rows may be arbitrarily late, out of order or duplicated, so the jobs use no watermarks.
Each job needs a dedicated store, and returns a snapshot of its table when the stream stops.
"""
