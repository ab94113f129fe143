"""Readers, writers and durable stores for queue, profiles, dead letters and outbox."""
