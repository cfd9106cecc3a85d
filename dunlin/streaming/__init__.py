"""Structured Streaming versions of the bot call-day jobs."""
