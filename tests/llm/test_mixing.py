import pytest
from pyspark.sql import functions as F

from lendloom.llm import queries
from lendloom.llm.mixing import mix_sources, named_weights, compute_source_targets
from lendloom.operators import joins
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, words
from tests.support import data_dir, rows, get_shuffled_columns


@pytest.mark.parametrize(
    ("total", "expected"),
    [(1.5, [20, 200, 1445, 0]), (0.01, [5.55, 3.7, 1.85, 0]), (3, [20, 200, 2000, 0])],
    ids=["limits cascade", "no limit", "all full"],
)
def test_redistributes_excess_from_capped_sources(table, total, expected):
    sources = [("a", 10, 3), ("b", 100, 2), ("c", 1000, 1), ("d", 0, 5)]
    weighted = table("source string, source_size int, weight int", *sources)
    targets = compute_source_targets(weighted, total, max_rate=2)
    assert [row[-1] for row in rows(targets)] == pytest.approx(expected)


def test_copy_counts_are_floor_or_ceiling_of_rate_regardless_of_plan(
    spark, monkeypatch
):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'few', NULL) AS source"
    )

    def run_mix(df):
        weights = named_weights({"few": 3, None: 1})
        return mix_sources(df, weights, size=F.lit(1), trials=1, keep_unused=True)

    baseline = run_mix(docs)
    assert get_shuffled_columns(baseline) == ""
    counts = rows(baseline.groupBy("source", "copy").count())
    assert counts == [
        ("few", 1, 2000),
        ("few", 2, 2000),
        ("few", 3, pytest.approx(500, abs=60)),
        (None, 0, pytest.approx(2500, abs=90)),
        (None, 1, pytest.approx(1500, abs=90)),
    ]
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert rows(run_mix(docs.repartition(3))) == rows(baseline)


def test_preserves_columns_and_counts_words_for_edge_case_rows(odd_docs):
    mixed = queries.standard_mix(odd_docs, keep_unused=True).filter("copy = copies")
    assert rows(mixed.select("doc_id", "size", "key", "`a.b`")) == sort_rows(
        (doc_id, len(words(text)), "mine", "mine") for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert (
        rows(mixed.filter("source IS NULL").select("target", "copies"))
        == [(4.0, 2)] * 2
    )


def test_empty_input_returns_empty_mix(no_docs):
    assert queries.standard_mix(no_docs).collect() == []


def test_source_mix_is_within_tolerance_of_targets(spark):
    mix = queries.source_mix(spark, data_dir("sf0.01"))
    assert mix.count() == 1000 and mix.filter("taken > 2 * size").isEmpty()
    for _, target, sampled_size in (
        mix.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.05)
