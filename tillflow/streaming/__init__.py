"""Structured Streaming jobs. No job sets a watermark, so late-arriving purchases are never dropped."""
