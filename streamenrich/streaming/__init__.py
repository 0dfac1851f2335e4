"""Structured Streaming jobs: the decoders, joins and aggregates run over topic streams."""
