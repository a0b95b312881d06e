"""Streaming jobs. Each runs on a trigger interval or until its backlog is processed, and resumes from a checkpoint."""
