"""Readers for delivered line files and the history tables."""
