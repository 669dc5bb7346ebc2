"""Catalog ML models: popularity prediction, audio clustering, recommendations, entity resolution and embeddings."""
