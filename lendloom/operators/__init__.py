"""Domain-independent DataFrame operators for any parent and child tables."""
