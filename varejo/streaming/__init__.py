"""Structured Streaming jobs over arriving sales lines and deliveries."""
