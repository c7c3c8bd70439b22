"""Plan shape: one text scan whatever the keyword count, no Python in the plan, no text in shuffles."""

from __future__ import annotations

import re

from catseek.plans.reports import search_flat, search_parented
from catseek.sources.catalog import load_catalog

MANY = ["dead", "lock", "nolock", "merge", "cursor", "tran", "order", "retry", "tmp", "waitfor"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_definitions_scanned_once_for_any_keyword_count(spark, sf001):
    cat = load_catalog(spark, sf001)
    for keywords in (MANY[:2], MANY):
        report = search_flat(cat, keywords, "any", "no")
        report.collect()
        plan = plan_of(report).split("== Initial Plan ==")[0]  # what ran, with repeated stages reused
        assert len(re.findall(r"FileScan parquet[^\n]*cat_definitions", plan)) == 1


def keyed_exchange_inputs(df) -> list[str]:
    """Input column lists of every hash- or range-partitioned exchange of the formatted plan."""
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    sections = re.split(r"\n(?=\(\d+\) )", text)
    out = []
    for sec in sections:
        if re.match(r"\(\d+\) Exchange", sec) and re.search(r"(hash|range)partitioning", sec):
            out.append(re.search(r"Input \[\d+\]: \[(.*)\]", sec).group(1))
    return out


def test_no_python_and_no_text_in_keyed_shuffles(spark, sf001):
    cat = load_catalog(spark, sf001)
    for df in (search_flat(cat, MANY, "all", "yes"), search_parented(cat, MANY, "any", "yes")):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        inputs = keyed_exchange_inputs(df)
        assert inputs
        for columns in inputs:
            assert "text#" not in columns and "_low#" not in columns


def test_parented_report_never_shuffles_all_objects(spark, sf001):
    cat = load_catalog(spark, sf001)
    filters = "spark.sql.optimizer.runtime.bloomFilter.enabled"  # their subqueries would repeat parts of the plan
    spark.conf.set(filters, "false")
    try:
        lines = plan_of(search_parented(cat, ["dead", "lock"], "all", "only")).split("\n")
    finally:
        spark.conf.unset(filters)
    scans = [i for i, line in enumerate(lines) if re.search(r"FileScan parquet.*cat_objects|FileScan parquet \[db#\d+,object_id#\d+L,schema_id", line)]
    assert scans
    for i in scans:
        assert "LeftSemi" in next(line for line in reversed(lines[:i]) if "Exchange" in line or "LeftSemi" in line)
