"""Predictions and suggestions learned from stored tags and the interaction log."""
