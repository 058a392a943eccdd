"""Test the loan training jobs on the stored tables with the default training config."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from lendloom.model.recipe import TrainingConfig
from lendloom.operators.metrics import roc_auc_exact
from lendloom.operators.sampling import split_sizes
from lendloom.plans.training import train_on_applications
from lendloom.sources.tables import materialize, read_table
from tests.support import data_dir, rows


def assert_split_sizes_and_baseline_auc(scores_df, source_df, keys):
    """Assert exact split sizes and a test AUC above the ext_source_2 baseline minus 0.1."""
    sizes = Counter(dict(scores_df.groupBy("split").count().collect()))
    assert sizes == split_sizes(source_df.count())
    test_df = scores_df.filter("split = 'test'").join(
        source_df.select(*keys, "ext_source_2"), keys
    )
    min_auc = (
        roc_auc_exact(test_df.withColumn("probability", -F.col("ext_source_2")))
        .first()
        .auc
        - 0.1
    )
    assert roc_auc_exact(test_df).first().auc > min_auc > 0.5


def test_sharded_loss_is_comparable_to_single_shard_with_default_config(
    spark, tmp_path
):
    replica_ids = F.explode(
        F.sequence(F.col("sk_id_curr") * 5, F.col("sk_id_curr") * 5 + 4)
    )
    applications_df = read_table(spark, data_dir("sf0.1"), "application_train")
    replicated_df = materialize(
        applications_df.withColumn("sk_id_curr", replica_ids), "enlarged"
    )
    sharded_run = train_on_applications(replicated_df, f"{tmp_path}/sharded")
    single_shard_run = train_on_applications(
        replicated_df, f"{tmp_path}/alone", TrainingConfig(shards=1)
    )
    scores_df = materialize(sharded_run.scores(), "scores")
    assert TrainingConfig().shards > 1 and scores_df.count() == 50_000
    assert_split_sizes_and_baseline_auc(scores_df, replicated_df, ["sk_id_curr"])
    assert abs(scores_df.selectExpr("avg(probability - target)").first()[0]) < 0.02
    losses = [
        run.model.last_measurement("val").log_loss
        for run in (sharded_run, single_shard_run)
    ]
    assert losses[0] < 1.15 * losses[1]
