"""Machine learning models trained on listings, buyer interactions and moderator verdicts."""
