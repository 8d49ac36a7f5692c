"""Generic DataFrame transformations with no baseball-specific logic."""
