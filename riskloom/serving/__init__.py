"""Batch and streaming validation, scoring and explanation of applications with registered models."""
