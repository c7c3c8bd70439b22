"""Both report layouts on the hand-made catalog, rows and order included."""

from __future__ import annotations

import pytest

from catseek.plans.reports import rank_flat_report, search_flat, search_parented
from tests.fixtures import hand_catalog

DL = ["dead", "lock"]


@pytest.fixture(scope="module")
def cat(spark):
    return hand_catalog(spark)


def names(df):
    return [(r["db"], r["object_name"], r["type_desc"]) for r in df.collect()]


def test_parented_names_only_all(cat):
    rows = names(search_parented(cat, DL, "all", "only"))
    assert [n for _, n, _ in rows] == [
        "dbo.CK_deadlock", "dbo.deadlock_log", "deadlock_id", "PK_DeadLock", "//deadlock", "//deadlock",
    ]
    assert [d for _, _, d in rows][-2:] == ["SB_CONTRACT", "SB_MESSAGE_TYPE"]


def test_parented_with_system_tables(cat):
    rows = [n for _, n, _ in names(search_parented(cat, DL, "all", "only", include_system_tables=True))]
    assert rows == [
        "dbo.CK_deadlock", "dbo.deadlock_log", "deadlock_id", "PK_DeadLock",
        "dbo.sysdeadlocks", "deadlock_no", "//deadlock", "//deadlock",
    ]


def test_parented_definitions_all(cat):
    assert [n for _, n, _ in names(search_parented(cat, DL, "all", "no"))] == ["ops.purge"]


def test_parented_definitions_any_flags_and_order(cat):
    rows = search_parented(cat, DL, "any", "no").collect()
    got = [(r["db"], r["object_name"], r["dead"], r["lock"]) for r in rows]
    assert got == [
        ("app", "ops.purge", 1, 1),
        ("app", "dbo.sync", 1, None),
        ("app", "dbo.dead_letters", None, 1),
        ("app", "dbo.split_word", 1, None),
        ("dw", "dbo.sync", None, 1),
    ]
    assert {r["set"] for r in rows} == {1}


def test_parented_all_sources_match_within_one_source(cat):
    rows = [n for _, n, _ in names(search_parented(cat, DL, "all", "yes"))]
    assert rows == [
        "ops.purge", "dbo.CK_deadlock", "dbo.deadlock_log", "deadlock_id", "PK_DeadLock", "//deadlock", "//deadlock",
    ]
    assert "dbo.dead_letters" not in rows


def test_flat_pools_across_databases(cat):
    rows = names(search_flat(cat, DL, "all", "no"))
    assert [(d, n) for d, n, _ in rows] == [("app", "dbo.sync"), ("dw", "dbo.sync"), ("app", "ops.purge")]


def test_flat_with_names(cat):
    rows = [n for _, n, _ in names(search_flat(cat, DL, "all", "yes"))]
    assert rows == [
        "dbo.sync", "dbo.sync", "ops.purge", "dbo.dead_letters", "dbo.CK_deadlock", "dbo.PK_DeadLock",
        "dbo.sysdeadlocks", "dbo.sysdeadlocks.deadlock_no", "dbo.deadlock_log", "dbo.deadlock_log.deadlock_id",
    ]


def test_flat_unpooled(cat):
    rows = names(search_flat(cat, DL, "all", "no", pool_databases=False))
    assert [n for _, n, _ in rows] == ["ops.purge"]


def test_flag_columns_follow_keyword_order(cat):
    df = search_flat(cat, ["lock", "DEAD"], "any", "no")
    assert df.columns[-2:] == ["DEAD", "lock"]


@pytest.mark.parametrize("keywords", [[], ["dead", None], ["dead", "DEAD"]])
def test_bad_keyword_sets_are_rejected(cat, keywords):
    with pytest.raises(ValueError):
        search_flat(cat, keywords)
    with pytest.raises(ValueError):
        search_parented(cat, keywords)


def test_database_list_selects_case_insensitively(cat):
    df = search_parented(cat, DL, "any", "no", databases="'DW', [nothing]")
    assert {r["db"] for r in df.collect()} == {"dw"}
    assert search_parented(cat, DL, "any", "no", databases="").count() == 0
    assert search_parented(cat, DL, "any", "no", databases="master").count() == 0


def test_whole_text_finds_keywords_cut_by_fragments(cat):
    fragment_wise = {r["object_name"] for r in search_flat(cat, DL, "any", "no").collect()}
    whole = {(r["object_name"], r["dead"], r["lock"]) for r in search_flat(cat, DL, "any", "no", whole_text=True).collect()}
    assert ("dbo.split_word", 1, 1) in whole
    assert fragment_wise <= {n for n, _, _ in whole}


def test_keyword_named_like_a_column_needs_an_alias(cat, tmp_path):
    with pytest.raises(ValueError, match="alias"):
        search_parented(cat, ["type"], "any", "only")
    report = search_parented(cat, ["type", "lock"], "any", "only", aliases={"type": "has_type"})
    report.write.parquet(f"{tmp_path}/report")
    assert {"has_type", "lock"} < set(report.columns)


def test_keyword_with_a_dot_can_be_ranked(cat):
    ranked = rank_flat_report(search_flat(cat, ["dbo.", "dead"], "any", "yes"), ["dbo.", "dead"])
    assert sorted(r["position"] for r in ranked.collect()) == list(range(1, ranked.count() + 1))
