"""Readers and writers. Existing inputs and outputs are never overwritten or deleted."""
