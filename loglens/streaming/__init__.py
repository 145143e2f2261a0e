"""Streaming jobs over message subscriptions, and their exactly-once sinks."""
