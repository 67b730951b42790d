"""Structured Streaming jobs: current bars, latest momentum and current order state."""
