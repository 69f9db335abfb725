"""Rating, forecasting and clustering models fitted to game data."""
