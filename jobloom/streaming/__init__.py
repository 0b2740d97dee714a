"""Structured Streaming jobs that incrementally update the warehouse and live result tables."""
