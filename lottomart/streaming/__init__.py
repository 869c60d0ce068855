"""Structured Streaming jobs over arriving sales extract rows."""
