"""Plain text processing jobs."""
