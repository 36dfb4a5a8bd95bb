"""Data quality checks, the quality gate, and diagnostics for failed checks."""
