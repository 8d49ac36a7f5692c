"""Season statistics: load and join the basic and advanced sources, and build the training tables."""
