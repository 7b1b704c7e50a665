"""Structured Streaming versions of the line items and the activity table."""

__all__ = []
