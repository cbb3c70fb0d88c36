"""Command-line interface with one command per job. Store locations are passed as arguments."""
