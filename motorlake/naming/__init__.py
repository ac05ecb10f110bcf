"""Entity resolution for brands and models: group related spellings and codes."""
