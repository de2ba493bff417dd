"""Structured Streaming over landing folders: sources, per-batch quality steps and stream jobs."""
