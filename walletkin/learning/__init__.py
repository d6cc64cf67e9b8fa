"""Models trained on transactions: bot detection, segmentation, recommendations and embeddings."""
