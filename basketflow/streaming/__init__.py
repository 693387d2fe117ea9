"""Structured Streaming loads over a feed of delivered line files."""
