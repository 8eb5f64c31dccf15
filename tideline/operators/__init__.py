"""Reusable DataFrame operators: tables, keys, de-duplication, ranking,
streaks, hierarchies, audits and nested-document flattening."""
