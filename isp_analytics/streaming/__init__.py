"""Structured Streaming jobs over the payment and call logs."""
