"""Readers for topic logs, captured feed lines and reference tables."""
