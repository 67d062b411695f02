"""Restartable micro-batch processing with state kept as versioned tables."""
