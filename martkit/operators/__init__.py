"""DataFrame -> DataFrame operators of the mart (lazy; no actions)."""
