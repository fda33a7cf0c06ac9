"""Structured Streaming jobs over the relayed weather messages and delivered files."""
