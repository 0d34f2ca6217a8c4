"""Customers entered twice, against a comparison of all pairs."""

from collections import Counter

import pytest

import bruteforce as bf
from ticketlens.operators.components import connected_components
from ticketlens.plans import customers
from ticketlens.plans.refine import merge_current_tickets
from ticketlens.sources.tables import read_table


def near(a, b):
    """Equal, or made equal by one inserted, removed or replaced character."""
    if a == b or min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return a == b != ""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(rows):
    names = {}
    for customer, name in rows:
        if customer is not None:
            names.setdefault(customer, set()).add(customers.plain_name(name))
    root = {c: c for c in names}
    changed = True
    pairs = [(a, b) for a in names for b in names if a < b and any(near(x, y) for x in names[a] for y in names[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    sizes = Counter(root.values())
    return {(c, r, sizes[r]) for c, r in root.items()}


def test_groups_of_made_up_names_equal_all_pairs(spark):
    names = ["Ümlaut Works", "umlautworks", "UMLAUT-WORK", "Umlaut Workz", "abcd", "abce", "ABCD.", "abcde", "abcd f", "bacde", "abcdefg", "abcdef", "", "--", None, "東京支店本部", "東京支店本社",
             "Fifth 1", "Fifth 2", "Fifth 3", "Fifth 34", "Sixth", "é" * 40]
    rows = [(f"c{i:02}", n) for i, n in enumerate(names)] + [("c05", "Fifth 9"), ("c21", "abcdefgh"), (None, "Sixth"), ("c00", "Ümlaut Works")]
    got = customers.customer_groups(spark.createDataFrame(rows, "customer_id string, customer_name string"))
    assert {tuple(r) for r in got.collect()} == plain_groups(rows)


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 300)] + [(1000, i) for i in range(1001, 1200)] + [(5000, 4000), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(1000, 1200), 1000), 5000: 4000, 4000: 4000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
