"""End-to-end jobs that compose operators and write to the store or a report folder."""
