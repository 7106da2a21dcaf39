"""Structured Streaming jobs over landed payloads, pick writes and delivery receipts."""
