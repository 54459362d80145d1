"""Streaming jobs. Each stores its checkpoint and tables in one location and resumes from it."""
