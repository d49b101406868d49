"""Summaries, rankings and searches over the feature tables."""
