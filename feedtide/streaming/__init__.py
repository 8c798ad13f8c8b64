"""Structured Streaming jobs. Each resumes from its checkpoint and processes micro-batches idempotently."""
