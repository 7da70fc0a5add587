"""Simple listings and metrics, each a single relational operation over the tables."""
