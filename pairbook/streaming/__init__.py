"""Structured Streaming: match landed files as they arrive."""
