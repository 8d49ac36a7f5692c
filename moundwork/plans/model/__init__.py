"""The strikeouts-per-game model: samples, training, evaluation and scoring."""
