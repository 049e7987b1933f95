"""Source table definitions and readers."""
