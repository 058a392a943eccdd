import pytest
from pyspark.sql import functions as F

from lendloom.operators import constraints, joins
from tests.support import rows


def test_suffixes_only_colliding_column_names(table):
    left_df = table("a int, k int", (10, 1), (20, 2), (30, None))
    joined_df = joins.left_join_suffix(
        left_df, table("k int, a int, b int", (1, 7, 8)), "k", "_x"
    )
    assert joined_df.columns == ["a", "k", "a_x", "b"]
    assert rows(joined_df) == [
        (10, 1, 7, 8),
        (20, 2, None, None),
        (30, None, None, None),
    ]


def test_rejects_suffix_that_creates_duplicate_column_name():
    with pytest.raises(ValueError, match="unique"):
        joins.suffixed_names(["a", "a_x"], ["a"], "_x")


@pytest.mark.parametrize(
    ("literal", "credits"),
    [(False, [12, 11, 20, None]), (True, [11, 11, None, None])],
    ids=["own credits", "mean id"],
)
@pytest.mark.parametrize("base", [0, 2**62], ids=["small ids", "ids beyond doubles"])
def test_joins_latest_record_via_bridge_table(table, literal, credits, base):
    bridge_rows = [(1, 10), (1, 12), (2, 11), (2, 11), (3, 20), (3, 21)]
    report_rows = [
        (10, -3, 1),
        (12, -1, 2),
        (11, -5, 3),
        (20, -2, 4),
        (21, -2, 5),
        (99, 0, 6),
    ]
    joined_df = joins.join_latest_via_bridge(
        table("p int", (1,), (2,), (3,), (4,)),
        table("p int, c bigint", *((p, base + c) for p, c in bridge_rows)),
        table(
            "c bigint, month int, ord bigint",
            *((base + c, m, o) for c, m, o in report_rows)
        ),
        "p",
        "c",
        "month",
        ["ord"],
        literal,
    )
    assert [c for _, c in rows(joined_df.select("p", F.col("c") - base))] == credits


def test_lookup_join_balances_skewed_key_and_preserves_rows(spark, like_a_cluster):
    left_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS k"
    )
    right_df = spark.range(6000).selectExpr("id AS k", "-id AS v")
    joined_df = joins.lookup_join(
        left_df, right_df, ["k"], right_bytes=joins.BROADCAST_BYTES + 1
    )
    assert rows(joined_df) == rows(left_df.join(right_df, "k", "left"))
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max("v")
    )
    assert max(row.n for row in partition_stats_df.collect()) < 9000 / 8 * 1.4


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_constraints_return_violating_rows(table, monkeypatch, limit):
    for module in (joins, constraints):
        monkeypatch.setattr(module, "BROADCAST_BYTES", limit)
    ordered_df = table("k bigint, ord bigint", (1, 5), (1, 3), (1, 4), (2, 1))
    assert rows(constraints.repeated_keys(ordered_df, ["k"], "ord")) == [
        ('{"k":1,"ord":4}', 1),
        ('{"k":1,"ord":5}', 1),
    ]
    duplicates_df = table("k bigint", (1,), (1,), (1,), (2,))
    assert rows(constraints.repeated_keys(duplicates_df, ["k"])) == [('{"k":1}', 2)]
    parents_df = duplicates_df.filter("k = 1")
    assert rows(constraints.orphans(ordered_df, "k", parents_df)) == [
        ('{"k":2,"ord":1}', 1)
    ]


def test_heavily_duplicated_row_does_not_cause_partition_skew(
    spark, monkeypatch, like_a_cluster
):
    captured_joins = []

    def capture_salted_join(left_df, right_df, join_keys, _):
        captured_joins.append(joins.lookup_join(left_df, right_df, join_keys))
        return captured_joins[-1]

    monkeypatch.setattr(constraints, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(constraints, "lookup_join", capture_salted_join)
    duplicates_df = spark.range(9000).selectExpr("IF(id % 3 = 0, 0, id) AS k")
    assert rows(constraints.repeated_keys(duplicates_df, ["k"])) == [('{"k":0}', 2999)]
    by_partition = captured_joins[0].groupBy(F.spark_partition_id())
    partition_stats_df = by_partition.agg(F.count("*").alias("n"), F.max("_offends"))
    assert max(row.n for row in partition_stats_df.collect()) < 6000 / 8 * 1.4
