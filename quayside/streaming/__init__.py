"""Structured Streaming registration over upload notices or the landing listing."""
