"""Structured Streaming versions of the contact jobs, restartable from checkpoints."""
