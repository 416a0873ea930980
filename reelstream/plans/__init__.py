"""User-facing queries and batch jobs, organized by domain."""
