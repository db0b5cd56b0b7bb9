"""Size-based planning decisions: where to split data, when to materialize it and whether to broadcast it."""
