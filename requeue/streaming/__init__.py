"""Structured Streaming entry points: trigger-driven cycles, trigger
monitoring, and queue resolution as profiles arrive."""
