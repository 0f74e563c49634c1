"""Structured Streaming jobs over file sources, each batch applied idempotently by batch id."""
