import pytest

from lendloom.functions.scalars import number, text
from lendloom.operators import projections
from tests.conftest import EDGE_CASE_LABELS
from tests.support import rows

NAN, INF = float("nan"), float("inf")


def test_literals_round_trip_through_sql_parser(spark):
    labels = EDGE_CASE_LABELS[1:]
    numbers = [0.1 + 0.2, -5e-324, 1.7e308, -INF]
    literals_df = spark.range(1).selectExpr(*map(text, labels), *map(number, numbers))
    assert list(literals_df.first()) == labels + numbers


def test_ratio_is_null_for_missing_operands_and_zero_divisors(table):
    pairs = [
        (100.0, 50.0),
        (100.0, 0.0),
        (None, 50.0),
        (NAN, 1.0),
        (1.0, NAN),
        (0.0, 4.0),
    ]
    df = table(
        "i int, a double, b double", *((i, *pair) for i, pair in enumerate(pairs))
    )
    ratios_df = projections.ratio_features(df, {"a per b": ("a", "b")})
    assert [row[-1] for row in rows(ratios_df)] == [2.0, None, None, None, None, 0.0]


def test_cast_int_truncates_toward_zero(table):
    df = table("i int, x double", *enumerate([0.9, -1.9, 1.0, None, NAN, 1e30]))
    assert [x for _, x in rows(projections.cast_int(df, ["x"]))] == [
        0,
        -1,
        1,
        None,
        None,
        None,
    ]


def test_one_hot_label_encodes_invalid_labels_as_all_zeros(table):
    df = table("i int, y int", *enumerate([0, 1, 2, None]))
    assert rows(projections.one_hot_label(df, "y")) == [
        (0, 1, 0),
        (1, 0, 1),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_fill_nulls_only_fills_columns_matching_value_type(table):
    df = table("`a.b` double, n bigint, s string, t string", (NAN, None, None, None))
    assert rows(projections.fill_nulls(df, 0)) == [(0.0, 0, None, None)]
    assert rows(projections.fill_nulls(df.drop("a.b"), "x", ["s"])) == [
        (None, "x", None)
    ]


def test_columns_are_selected_and_split_by_role(table):
    df = table(
        "k bigint, other_id bigint, s string, x double, y int", (1, 2, "a", 3.0, 1)
    )
    assert projections.select_by_type(df, "text", keep=["k"]).columns == ["k", "s"]
    metadata_df, remaining_df = projections.split_metadata(
        df, ["k", "other_id"], keys=["k"]
    )
    features_df, labels_df = projections.split_label(remaining_df, "y", ["k"])
    assert metadata_df.columns == ["k", "other_id"]
    assert (features_df.columns, labels_df.columns) == (["k", "s", "x"], ["k", "y"])


def test_drops_index_column_and_sanitizes_names(table):
    df = table("`Unnamed: 0` int, `PREV APP COUNT` int", (0, 1))
    without_index_df = projections.drop_if_present(df, ["Unnamed: 0", "absent"])
    assert projections.sanitize_names(without_index_df).columns == ["prev_app_count"]


def test_sanitize_names_rejects_collisions(table):
    with pytest.raises(ValueError, match="a_b"):
        projections.sanitize_names(table("`a b` int, A_B int"))


def test_pack_columns_preserves_order(table):
    df = table("k int, s string, a int, b double, z int", (1, "x", 2, None, 9))
    packed_df = projections.pack_columns(df, {"numbers": ["a", "b"], "texts": ["s"]})
    assert rows(packed_df) == [(1, [2.0, None], ["x"], 9)]
