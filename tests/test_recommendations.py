"""Companions, offers, rules and affinities on small made-up orders, against brute force."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from cobasket.operators.pairs import pair_counts
from cobasket.plans import tables, tables_sql
from conftest import rows_of, sql_rows

ITEMS = "order_id long, product_id long"


def baskets(rows):
    found = {}
    for order, product in rows:
        if order is not None and product is not None:
            found.setdefault(order, set()).add(product)
    return found


def random_rows(seed, n_orders=50, n_products=7):
    rnd = random.Random(seed)
    rows = [(o, p) for o in range(n_orders) for p in range(n_products) if rnd.random() < 0.7 / (1 + p % 4)]
    return rows + rnd.choices(rows, k=20) + [(None, 1), (3, None), (1000, 99)]


def brute_rules(orders, support, confidence):
    products = sorted(set().union(*orders.values()))
    count = lambda s: sum(s <= basket for basket in orders.values())
    n = len(orders)
    for size in range(1, len(products)):
        for antecedent in itertools.combinations(products, size):
            before = count({*antecedent})
            for consequent in {*products} - {*antecedent}:
                both = count({*antecedent, consequent})
                if both and 100 * both >= support * n and 100 * both >= confidence * before:
                    yield antecedent, consequent, both, both / n, both / before, both / before / (count({consequent}) / n)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_affinities_match_sql(spark, data_dir, scale):
    got, want = (
        {r[:3]: r[3:] for r in rows}
        for rows in (rows_of(tables.order_affinities(spark, f"{data_dir}/{scale}")), sql_rows(f"{data_dir}/{scale}", tables_sql.PRODUCT_AFFINITIES_SQL))
    )
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
