"""Reports on the match feed, the feature stores and the served predictions."""
