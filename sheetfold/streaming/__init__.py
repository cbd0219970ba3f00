"""Structured Streaming jobs over the drop folder's arrival listing."""
