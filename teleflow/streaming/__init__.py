"""Structured Streaming versions of the running reports over the event stream
and the landing folder."""
