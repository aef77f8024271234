"""Table-level operations built from DataFrame transformations."""
