"""Entity resolution: corporate groups and name variants."""

import random
from itertools import pairwise

from orderlens.operators import identity
from orderlens.plans.components import connected_components
from orderlens.plans.literals import create_literal_df
from tests.comparison import assert_same_rows
from tests.samples import make_df


def test_connected_components_of_long_chains_star_and_cycle(spark):
    nodes = random.Random(3).sample(range(10**6), 700)
    chain = nodes[:300]
    star = nodes[300:500]
    cycle = nodes[500:600]
    sorted_chain = sorted(nodes[600:])
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *pairwise(cycle + cycle[:1]),
        *pairwise(sorted_chain),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle, sorted_chain)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(
        connected_components(create_literal_df(spark, edges, "a bigint, b bigint")),
        expected,
    )


def test_grouping_ignores_blank_values_and_never_matches_name_to_phone(spark):
    identifiers = [
        (1, "A", ""),
        (2, "A", "555"),
        (3, None, "555"),
        (4, "555", ""),
        (5, "", None),
        (None, "A", "9"),
    ]
    rows = [
        (key, name, None, None, None, phone)
        for key, name, phone in [*identifiers, (6, "", "9")]
    ]
    assert_same_rows(
        identity.resolve_customer_groups(make_df(spark, "customers", rows)),
        [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6)],
    )


def test_name_variants_normalise_case_whitespace_and_unicode_but_keep_accents(spark):
    rows = [(1, "Café Sol"), (1, "CAFÉ\t sol "), (2, "Cafe Sol"), (3, " "), (4, " ")]
    variants = identity.find_name_variants(make_df(spark, "customers", rows))
    assert_same_rows(variants, [("café sol", 2, 1, 1)])
