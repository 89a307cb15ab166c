"""Row-level Column expressions for billing data."""
