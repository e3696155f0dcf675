"""Structured Streaming jobs that keep the snapshots and marts current as
landings arrive."""
