"""Data sources: the HTTP API, the message topic and table exports."""
