"""Streaming jobs that maintain the batch results incrementally, handling out-of-order data and restarts."""
