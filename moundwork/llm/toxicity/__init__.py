"""A toxicity classifier trained by weak supervision, in three stages: `voters`, `label_model` and `classifier`."""
