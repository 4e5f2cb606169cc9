"""Structured Streaming jobs over the orders feed read as a stream of drop files."""
