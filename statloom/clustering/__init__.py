"""Clustering algorithms: centroid-based, mixture-based, density-based and graph-based."""
