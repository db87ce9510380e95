"""Structured Streaming jobs: the batch transforms applied per micro-batch of arriving loads."""
