"""Structured Streaming jobs that keep products current as imagery arrives."""
