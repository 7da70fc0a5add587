"""Models trained on past exercises: difficulty, forecasts, recommendations and profiles."""
