"""Structured Streaming jobs. Each checkpoints its offsets and resumes from them on restart."""
