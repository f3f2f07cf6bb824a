"""Dimensionality reduction: PCA, non-negative matrix factorisation and neighbour embeddings."""
