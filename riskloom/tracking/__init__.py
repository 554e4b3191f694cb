"""Experiment tracking queries and the model registry."""
