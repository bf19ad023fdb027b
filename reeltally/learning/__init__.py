"""Scores, predictions and recommendations learned from the rating history."""
