"""Check every query plan these tests execute for pairwise joins and row-at-a-time Python UDFs."""

from tests.jobs.conftest import only_scalable_plans

__all__ = ["only_scalable_plans"]
