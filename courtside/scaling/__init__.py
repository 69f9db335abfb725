"""Utilities for handling data skew, where one game, team or season accounts for much of the data."""
