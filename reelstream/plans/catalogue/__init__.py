"""The movie catalogue: imports, analytics, reporting and models."""
