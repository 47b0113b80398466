"""Column expressions, and the small per-image helpers that run inside tasks."""
