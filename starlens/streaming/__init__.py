"""Structured Streaming jobs over topics (Kafka or landed message tables) and posts."""
