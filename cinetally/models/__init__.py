"""Models trained on the ratings: predictions, recommendations, segments and embeddings."""
