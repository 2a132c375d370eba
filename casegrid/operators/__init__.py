"""Query building blocks: pure DataFrame -> DataFrame functions."""
