"""Readers and landing jobs for the raw input tables."""
