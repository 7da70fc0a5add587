"""Reports on the scenario catalogue, group progress and instructors."""
