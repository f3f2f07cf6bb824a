"""Neighbor search without all-pairs comparison, and algorithms on the resulting graphs."""
