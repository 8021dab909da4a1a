"""Streaming jobs that process input files as they arrive and resume from checkpoints."""
