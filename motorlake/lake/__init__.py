"""Storage layout of the lake, and reading, writing and validation of each layer."""
