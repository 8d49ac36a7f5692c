"""Compare closing lines with season statistics, model predictions and game results."""
