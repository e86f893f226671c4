"""Overdue tiers: right-closed buckets of days overdue."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

# Bucket edges in days overdue. Each tier is labelled with its interval, e.g. "(0, 7]".
TIER_EDGES = (-1, 0, 7, 30, 60, 90, 120, 10000)
TIERS = tuple(f"({low}, {high}]" for low, high in pairwise(TIER_EDGES))

CURRENT_TIER = TIERS[0]
# The lender makes no loss provision for loans that are at most a week overdue.
UNPROVISIONED_TIERS = TIERS[:2]


def overdue_tier(days_overdue: Column) -> Column:
    """Map days overdue to a tier label, or null if the value is outside all buckets."""
    return coalesce(
        *[
            when((days_overdue > low) & (days_overdue <= high), tier)
            for tier, (low, high) in zip(TIERS, pairwise(TIER_EDGES))
        ]
    )
