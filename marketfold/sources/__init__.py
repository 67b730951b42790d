"""Typed table readers (batch and streaming), validated sinks and latest-wins tables."""
