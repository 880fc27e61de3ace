"""Structured Streaming jobs."""

__all__ = []
