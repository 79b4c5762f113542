"""Structured Streaming jobs: claim intake, change-feed merge, FNOL scoring, score monitoring."""
