"""Structured Streaming versions of the summaries, with result tables that persist across restarts."""
