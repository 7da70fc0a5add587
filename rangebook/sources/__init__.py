"""Data sources and sinks: exports, the request log, stores and scratch tables."""
