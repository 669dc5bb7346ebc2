"""Domain-independent DataFrame transformations, designed to handle skewed keys."""
