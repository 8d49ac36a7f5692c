"""License notice detection: notice `templates`, word-level `alignment` and the corpus `scan`."""
