"""Structured Streaming jobs over the play store and uploaded history files."""
