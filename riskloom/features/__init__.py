"""Feature blocks: the measures and aggregate features computed from each source table."""
