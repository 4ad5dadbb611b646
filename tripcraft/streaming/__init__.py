"""Structured Streaming jobs over topic messages: decoding, tumbling and session windows, sinks."""
