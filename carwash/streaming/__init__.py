"""Structured Streaming jobs over the registration feed folder."""
