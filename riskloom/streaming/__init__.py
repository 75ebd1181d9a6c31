"""Structured Streaming jobs for the transaction feed and analyst case edits."""
