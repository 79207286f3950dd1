"""Structured Streaming jobs. Each job stores its checkpoint in its output directory and resumes from it."""
