"""Sentiment drop detection against an adaptive baseline, and downstream analytics."""
