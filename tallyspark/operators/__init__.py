"""Reusable DataFrame operators: cleaning, valid-time and as-of joins,
period series, global positions, connected components, lineage cuts."""
