"""Composed plans: one cycle, the durable runner, and table-reading jobs."""
