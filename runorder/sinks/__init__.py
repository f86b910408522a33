"""Where results go: versioned tables, quarantine folders and JSON text."""
