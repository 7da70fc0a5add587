"""Reusable DataFrame transformations, designed for skewed inputs with hot keys."""
