"""cobasket: exact product-pair counts of order baskets on Spark.

Operators are DataFrame-to-DataFrame functions (``cobasket.operators``), with
file sources and sinks in ``cobasket.sources``, column expressions in
``cobasket.functions``, batch jobs in ``cobasket.plans`` and incremental and
streaming maintenance of pair counts in ``cobasket.streaming``.
"""

from cobasket.operators.items import distribute, profile_items, replicate_items
from cobasket.operators.pairs import (
    build_baskets,
    canonical_pairs,
    count_pairs,
    expand_pairs,
    max_pair_count,
    pair_counts,
    top_pairs,
    weighted_items,
)
from cobasket.sources.reports import format_report, publish_report, read_report, write_report

__all__ = [
    "build_baskets",
    "canonical_pairs",
    "count_pairs",
    "distribute",
    "expand_pairs",
    "format_report",
    "max_pair_count",
    "pair_counts",
    "profile_items",
    "publish_report",
    "read_report",
    "replicate_items",
    "top_pairs",
    "weighted_items",
    "write_report",
]
