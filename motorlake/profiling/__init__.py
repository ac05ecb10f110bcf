"""Data profiling of raw price rows, used to justify the grain and the quality rules."""
