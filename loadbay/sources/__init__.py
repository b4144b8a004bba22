"""Readers that combine multiple inputs of the same source type into one DataFrame."""
