"""Jobs for small greyscale images of signs, stored as one row of pixels per image."""

from statloom.plans.images.classes import (
    image_multiclass,
    image_random_forest,
    nearest_class_center,
    silhouette_scores,
)
from statloom.plans.images.components import (
    image_nmf,
    image_pca_extremes,
    image_pca_reconstruction,
    image_power_components,
    sparse_pca,
)

__all__ = [
    "image_multiclass",
    "image_nmf",
    "image_pca_extremes",
    "image_pca_reconstruction",
    "image_power_components",
    "image_random_forest",
    "nearest_class_center",
    "silhouette_scores",
    "sparse_pca",
]
