"""Properties that hold for any keyword set on the hand-made and the sample catalogs."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from catseek.plans.reports import search_flat, search_parented
from catseek.sources.catalog import load_catalog
from tests.compare import rows_of
from tests.fixtures import hand_catalog

VOCABULARY = ["dead", "lock", "nolock", "dead_", "%lock", "log", "sync", "ck", "Dead", "ops"]
keyword_sets = st.lists(st.sampled_from(VOCABULARY), min_size=1, max_size=3, unique_by=str.lower)
SLOW = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def entity_rows(df, keywords):
    return rows_of(df.drop(*keywords).collect())


@SLOW
@given(keywords=keyword_sets)
def test_all_is_subset_of_any(spark, keywords):
    cat = hand_catalog(spark)
    for search in (search_flat, search_parented):
        names = "yes" if search is search_flat else "only"
        every = set(entity_rows(search(cat, keywords, "all", names), keywords))
        some = set(entity_rows(search(cat, keywords, "any", names), keywords))
        assert every <= some
        if len(keywords) == 1:
            assert every == some


@SLOW
@given(keywords=keyword_sets)
def test_keyword_order_changes_nothing(spark, keywords):
    cat = hand_catalog(spark)
    a = search_parented(cat, keywords, "any", "yes").collect()
    b = search_parented(cat, list(reversed(keywords)), "any", "yes").collect()
    assert a == b


def test_parented_yes_is_disjoint_union_of_no_and_only(spark, sf001):
    cat = load_catalog(spark, sf001)
    kw = ["dead", "lock"]
    yes = set(rows_of(search_parented(cat, kw, "any", "yes").collect()))
    no = set(rows_of(search_parented(cat, kw, "any", "no").collect()))
    only = set(rows_of(search_parented(cat, kw, "any", "only").collect()))
    assert not (no & only)
    assert yes == no | only


@pytest.mark.parametrize("partitions", [1, 7])
def test_partitioning_changes_nothing(spark, sf001, partitions):
    cat = load_catalog(spark, sf001)
    base = rows_of(search_flat(cat, ["dead", "lock"], "any", "yes").collect())
    cat.definitions = cat.definitions.repartition(partitions)
    cat.objects = cat.objects.repartition(partitions)
    assert rows_of(search_flat(cat, ["dead", "lock"], "any", "yes").collect()) == base
