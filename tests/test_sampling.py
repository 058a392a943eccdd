from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendloom.operators import ordering, sampling
from lendloom.queries import sampling as queries
from lendloom.session import configured
from tests.support import rows


@pytest.mark.parametrize(
    ("n", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (11, (6, 2, 3)),
        (15, (9, 3, 3)),
        (100_001, (64_000, 16_000, 20_001)),
    ],
)
def test_split_sizes_are_exact(spark, n, sizes):
    split_df = sampling.train_val_test_split(spark.range(n), ["id"])
    counts = dict(split_df.groupBy("split").count().collect())
    assert tuple(counts.get(name, 0) for name in ("train", "val", "test")) == sizes


def test_split_depends_on_keys_and_seed_only(spark):
    df = spark.range(500).selectExpr("id DIV 10 AS a", "id % 10 AS b")
    baseline = rows(sampling.train_val_test_split(df, ["a", "b"]))
    assert baseline == rows(
        sampling.train_val_test_split(df.repartition(7), ["a", "b"])
    )
    assert baseline != rows(sampling.train_val_test_split(df, ["a", "b"], seed=1))


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    small, large = (
        rows(sampling.stable_split(spark.range(n), ["id"])) for n in (1000, 20_000)
    )
    assert small == large[:1000]
    fractions = {
        name: n / len(large) for name, n in Counter(name for _, name in large).items()
    }
    assert fractions == pytest.approx(
        {"train": 0.64, "val": 0.16, "test": 0.2}, abs=0.015
    )


def test_shuffle_batches_uses_independent_deterministic_permutation_per_epoch(spark):
    def collect_batches(df):
        batches_df = sampling.shuffle_batches(df, ["id"], epochs=(1, 2))
        return np.array(rows(batches_df.select("epoch", "id", "row_no", "batch_id")))

    first_epoch, second_epoch = epochs = collect_batches(spark.range(960)).reshape(
        2, 960, 4
    )
    for epoch in epochs:
        assert sorted(epoch[:, 2]) == list(range(960))
        assert list(np.bincount(epoch[:, 3])) == [250, 250, 250, 210]
    correlations = np.corrcoef(
        [first_epoch[:, 1], first_epoch[:, 2], second_epoch[:, 2]]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.12
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_batches(spark.range(960).repartition(5)) == epochs.reshape(-1, 4)
        ).all()


def test_unshuffled_batches_are_ordered_by_key(spark):
    batches_df = sampling.shuffle_batches(
        spark.range(5), ["id"], batch_size=2, shuffle=False
    )
    assert rows(batches_df.select("id", "row_no", "batch_id")) == [
        (i, i, i // 2) for i in range(5)
    ]


def test_head_rows_assigns_row_numbers_across_partitions(spark, like_a_cluster):
    head_df = ordering.head_rows(spark.range(1000), 700, [F.desc("id")])
    assert rows(head_df.select("row_no", "id")) == [(i, 999 - i) for i in range(700)]
    assert ordering.head_rows(spark.range(0), 3, ["id"]).count() == 0


def test_splits_and_batches_include_all_applicants(spark, rough_dir):
    counts = Counter(
        row.split for row in queries.train_val_test_split(spark, rough_dir).collect()
    )
    assert counts == sampling.split_sizes(counts.total())
    assert queries.approx_split(spark, rough_dir).count() == counts.total()
    assert queries.shuffle_batches(spark, rough_dir).count() == 3 * counts.total()
