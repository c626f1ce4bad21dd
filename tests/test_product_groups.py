"""Product groups on small made-up orders: no merge and hardly any move may raise modularity."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from cobasket.operators.pairs import pair_counts
from cobasket.plans import tables


def gains(counts, groups):
    """Modularity, the number of merges that would raise it, and that of single moves."""
    ties, degree, size, between = defaultdict(Counter), Counter(), Counter(), Counter()
    for a, b, n in counts:
        for x, y in ((a, b), (b, a)):
            ties[x][groups[y]] += n
            degree[x] += n
            between[groups[x], groups[y]] += n
    total = sum(degree.values())
    for product, n in degree.items():
        size[groups[product]] += n
    quality = sum(between[g, g] * total - size[g] ** 2 for g in size) / total**2
    merges = sum(between[g, h] * total > size[g] * size[h] for g, h in itertools.combinations(size, 2))
    moves = 0
    for product, n in degree.items():
        own = groups[product]
        stay = ties[product][own] * total - n * (size[own] - n)
        moves += max([0, *(tie * total - n * size[g] for g, tie in ties[product].items() if g != own)]) > stay
    return quality, merges, moves


def check(df, counts):
    rows = df.collect()
    groups = {r.product_id: r.group_id for r in rows}
    counts = [tuple(r) for r in counts.select("product1", "product2", "pair_count").collect()]
    assert len(rows) == len(groups) and groups.keys() == {p for c in counts for p in c[:2]}
    members = defaultdict(set)
    for product, group in groups.items():
        members[group].add(product)
    assert all(group == min(products) for group, products in members.items())
    quality, merges, moves = gains(counts, groups)
    assert merges == 0 and moves <= len(groups) / 100
    return quality, [*members.values()]


def test_the_whole_catalogue(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert check(tables.catalogue_groups(spark, folder), tables.order_pair_counts(spark, folder))[0] > 0
