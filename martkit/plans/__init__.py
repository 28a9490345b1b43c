"""The retail mart wired end to end."""
