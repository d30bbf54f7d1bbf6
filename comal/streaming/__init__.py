"""Structured Streaming jobs: change feeds applied with checkpointed restarts."""
