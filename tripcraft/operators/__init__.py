"""Relational building blocks: joins, deduplication, aggregates, sessions, checks, writers."""
