"""Structured Streaming building blocks: sources, restartable sinks and incremental operators."""
