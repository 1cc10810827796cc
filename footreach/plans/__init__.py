"""End-to-end jobs that take input tables and an output folder, and return the written results."""
