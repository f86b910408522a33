"""Where data comes from: stored tables, JSON documents and the raw feed."""
