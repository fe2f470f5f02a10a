"""Jobs that build and maintain the star schema: loads, quality gates, snapshots and merges."""
