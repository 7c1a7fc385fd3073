"""Structured Streaming building blocks: restartable sinks, message topics and time windows."""
