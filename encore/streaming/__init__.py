"""Structured Streaming jobs over the play message stream and location updates."""
