"""Structured Streaming jobs over the arriving ping feed."""
