"""Star schema dimensions, integrity checks and analytical views."""
