"""Structured Streaming jobs that keep the raw and bronze tables current as responses land."""
