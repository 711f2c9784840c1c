"""File-stream ingest of sheet exports with Structured Streaming."""
