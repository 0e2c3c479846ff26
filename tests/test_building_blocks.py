"""How loaded trips are picked, and the distributed prefix scan."""

import random

from farelake import jobs
from farelake.operators.scan import _sums_so_far, exclusive_running_max, running_totals
from tests.compare import assert_same_rows, spark_rows


def plan_text(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_loaded_trips_are_shuffled_only_if_the_file_list_is_too_large(spark, sf0001, capsys):
    original = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    small = jobs.raw_trips(spark, sf0001)
    text = plan_text(small, capsys)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    expected = spark_rows(small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = jobs.raw_trips(spark, sf0001)
        assert "BroadcastHashJoin" not in plan_text(large, capsys)
        assert_same_rows(spark_rows(large), expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original)


def test_prefix_scan_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 40), i, rnd.choice(["2024-01", "2024-02", "2024-03", "2024-04", None]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "t int, id int, label string")
    got = {r["id"]: r["before"] for r in
           exclusive_running_max(df, ["t", "id"], "label", "before", num_partitions=7).collect()}
    ordered = sorted(rows)
    expected = {}
    best = None
    for t, i, label in ordered:
        expected[i] = best
        if label is not None and (best is None or label > best):
            best = label
    assert got == expected
    assert df.count() == len(got)


def test_prefix_scan_handles_empty_input(spark):
    df = spark.createDataFrame([], "t int, id int, label string")
    assert exclusive_running_max(df, ["t", "id"], "label", "before", num_partitions=3).count() == 0


def test_running_totals_shuffle_once(spark):
    rows = [(i, i % 5 - 2, None if i % 7 == 0 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "i long, a long, b long")
    out = running_totals(df.repartition(4), ["i"], {"a": "all_a", "b": "all_b"}, num_partitions=6)
    expected = [(i, sum(r[1] for r in rows[: i + 1]), sum(r[2] or 0 for r in rows[: i + 1])) for i in range(300)]
    assert sorted(map(tuple, out.select("i", "all_a", "all_b").collect())) == expected
    exact = running_totals(df.selectExpr("i", "cast(a as decimal(38,0)) a"), ["i"], {"a": "all_a"}, num_partitions=6)
    assert sorted((r.i, int(r.all_a)) for r in exact.collect()) == [e[:2] for e in expected]
    in_place = _sums_so_far(df.repartitionByRange(3, "i").sortWithinPartitions("i"), ["a", "b"])
    assert in_place._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
