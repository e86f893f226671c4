"""Streaming jobs that keep per-loan tables up to date between monthly runs."""
