"""Structured Streaming jobs over the post topic, each checkpointed and replay-safe."""
