"""Structured Streaming jobs over the delivery manifest."""

__all__ = []
