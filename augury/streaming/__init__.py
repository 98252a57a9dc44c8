"""Structured Streaming helpers: file sources with a fixed schema, runs to the end of the input, versioned state."""
