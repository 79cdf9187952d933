"""Readers of landed vendor feeds and the layered table store."""
