"""Read-only analyses of news articles, lexicons and published scores."""
