"""Structured Streaming jobs that incrementally update an output table and resume from checkpoints."""
