"""Structured Streaming loads of staged documents with restart-safe outputs."""
