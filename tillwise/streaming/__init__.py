"""Structured Streaming jobs over the live sales feed."""
