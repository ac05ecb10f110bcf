"""Data quality rules and classification of Bronze rows as trusted, quarantined or duplicate."""
