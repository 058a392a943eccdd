import pytest

from lendloom.operators import profiling
from lendloom.queries import profiling as queries
from tests.support import data_dir, connect_duckdb, rows

NAN = float("nan")


@pytest.fixture
def odd(table):
    values = [(1, None, None), (2, NAN, "NULL"), (3, 0.0, ""), (4, -0.0, "")]
    return table("k int, x double, s string", *values)


def test_null_profile_counts_only_null_and_nan_as_missing(odd):
    assert rows(profiling.null_profile(odd)) == [("s", 1, 0.25), ("x", 2, 0.5)]


def test_distinct_counts_normalize_missing_values_and_signed_zeros(odd):
    expected = [("k", 4), ("s", 3), ("x", 2)]
    assert rows(profiling.distinct_counts(odd, odd.columns)) == expected
    assert rows(profiling.approx_distinct_counts(odd).drop("n_rows")) == expected


def test_empty_table_profile_includes_columns(table):
    empty_df = table("k bigint")
    assert rows(profiling.null_counts(empty_df)) == [("k", 0, 0, 0.0)]
    assert rows(profiling.distinct_counts(empty_df, ["k"])) == [("k", 0)]
    assert rows(profiling.approx_distinct_counts(empty_df)) == [("k", 0, 0)]
    assert rows(profiling.approx_heavy_keys(empty_df, "k")) == []


def test_approx_distinct_counts_are_within_five_percent(spark):
    folder = data_dir("sf0.01")
    conn = connect_duckdb(folder)
    for name, column, n_rows, estimate in queries.approx_distinct_counts(
        spark, folder
    ).collect():
        values = conn.sql(f"SELECT {column} FROM {name}").df()[column]
        exact = values.nunique(dropna=False)
        assert n_rows == len(values)
        assert abs(estimate - exact) <= max(2, 0.05 * exact), (name, column)


def test_two_level_sketch_merge_preserves_error_bounds(spark, monkeypatch):
    monkeypatch.setattr(profiling, "_SKETCHES_PER_MERGE", 3)
    n = 600_000
    key_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3000 IN (1, 2, 4) THEN -2
        WHEN id % 3000 = 5 THEN -3 ELSE id END AS k"""
    df = spark.range(n, numPartitions=8).selectExpr(key_expr)
    heavy_keys = {
        row.k: row.approx_rows for row in profiling.approx_heavy_keys(df, "k").collect()
    }
    assert heavy_keys == pytest.approx({-1: n / 3, -2: n / 1000}, abs=0.0005 * n)
    (estimate,) = profiling.approx_distinct_counts(df).collect()
    assert estimate.approx_distinct == pytest.approx(df.distinct().count(), rel=0.05)


def test_approx_heavy_keys_reports_all_heavy_hitters(spark, rough_dir):
    heavy_keys_df = queries.approx_heavy_keys(spark, rough_dir).filter(
        "table_name = 'pos_cash_balance'"
    )
    exact = connect_duckdb(rough_dir).sql(
        "SELECT sk_id_curr, count(*) FROM pos_cash_balance GROUP BY 1"
    )
    counts = dict(exact.fetchall())
    reported = dict(heavy_keys_df.select("sk_id_curr", "approx_rows").collect())
    assert reported.items() <= counts.items()
    assert {
        key for key, n in counts.items() if n >= sum(counts.values()) / 1000
    } <= set(reported)
