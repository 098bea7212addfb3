"""Column expressions for tags, paths, keys and durations."""
