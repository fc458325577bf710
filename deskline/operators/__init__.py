"""Column-level operators and DataFrame transformations."""
