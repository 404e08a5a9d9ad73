"""Structured Streaming versions of the lake-side jobs: the change rows arrive as a stream,
full loads and sources are static."""
