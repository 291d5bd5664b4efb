"""Physical plans: the work is pushed down, pruned and kept inside the JVM."""

from __future__ import annotations

import re

from obsflow.plans import messages, scoring, store, towns
from obsflow.sources.tables import scan_typed_columns


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> None:
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scoring_is_one_scan_and_projection(spark, sf001):
    df = scoring.score_rows(scoring.read_store(spark, sf001))
    plan = _plan(df)
    _no_python(plan)
    assert "Exchange" not in plan and "Join" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_typed_scan_reads_only_chosen_columns(spark, sf001):
    df = scan_typed_columns(scoring.read_store(spark, sf001), ["loc", "dr"])
    plan = _plan(df)
    match = re.search(r"ReadSchema: struct<([^>]*)>", plan)
    assert match and match.group(1) == "loc:string,dr:double"


def test_town_filter_reaches_the_scan(spark, sf001):
    plan = _plan(towns.filter_compare(spark, sf001))
    assert "PushedFilters: [IsNotNull(pop), LessThan(pop,10000)]" in plan


def test_lookups_broadcast_the_small_side(spark, sf001):
    for df in (towns.join_key_lookup(spark, sf001), scoring.scores_by_town(spark, sf001)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
        _no_python(plan)


def test_latest_write_needs_one_shuffle_on_the_key(spark, sf001):
    df = messages.latest_by_key(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    _no_python(plan)
    key_exchanges = re.findall(r"Exchange hashpartitioning\(loc#\d+, yyyy#\d+, mm#\d+, dd#\d+", plan)
    assert len(key_exchanges) == 1


def test_row_index_never_sorts_the_table_in_one_partition(spark, sf001):
    df = store.row_index(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The only single-partition window is over per-partition counts.
    assert "rangepartitioning" in _plan(df).lower() or "LogicalRDD" in plan
    assert "row_number" not in plan.lower()
