"""Reusable DataFrame operators: joins, signatures, as-of joins, daily series, upserts."""
