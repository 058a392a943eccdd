from pathlib import Path
from types import SimpleNamespace

import pytest

from lendloom.operators.incremental import HistorySummary
from lendloom.plans.feature_stores import ApplicantStore
from lendloom.sources import files
from lendloom.sources.keyed_table import KeyedTable
from tests.support import rows

KEY_VALUE_SCHEMA = "k int, v string"


def test_upsert_keeps_latest_values_across_compactions(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"], max_changes=2)
    expected = {}
    for batch in range(5):
        changes = {
            batch: f"new in {batch}",
            batch // 2: None if batch == 4 else f"set in {batch}",
        }
        assert keyed_table.upsert(table(KEY_VALUE_SCHEMA, *changes.items()), str(batch))
        expected |= changes
        assert dict(keyed_table.read().collect()) == expected
    reopened = KeyedTable(spark, str(tmp_path), ["k"])
    assert not reopened.upsert(table(KEY_VALUE_SCHEMA, (0, "replayed")), "1")
    assert dict(reopened.read().collect()) == expected
    assert len(reopened.superseded_folders()) == 3
    assert reopened.replace(table(KEY_VALUE_SCHEMA, (9, "alone")), "5")
    assert rows(keyed_table.read()) == [(9, "alone")]


def test_failed_write_preserves_previous_version(spark, table, tmp_path, monkeypatch):
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"])
    keyed_table.upsert(table(KEY_VALUE_SCHEMA, (1, "a")), "first")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(files, "write_bytes")
        keyed_table.upsert(table(KEY_VALUE_SCHEMA, (1, "lost"), (3, "lost")), "second")
    assert rows(keyed_table.read()) == [(1, "a")]
    assert keyed_table.upsert(table(KEY_VALUE_SCHEMA, (2, "b")), "second")
    assert rows(keyed_table.read()) == [(1, "a"), (2, "b")]


def test_incremental_aggregation_matches_full_aggregation(spark, table, tmp_path):
    ddl = "k int, month int, ord int, x double, status string"
    batches = {
        "first": [
            (1, -1, 5, 10.0, "kept"),
            (2, -3, 1, None, "old"),
            (3, -1, 2, 1.0, "old"),
        ],
        "late": [
            (1, -2, 6, 40.0, "older month"),
            (2, -1, 7, 5.0, None),
            (3, 0, 8, 1.0, "new"),
        ],
    }
    summary = HistorySummary("k", "month", ["ord"], ["x"], ["status"])
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"])
    applied = [
        summary.upsert(keyed_table, table(ddl, *batches[b]), b)
        for b in ("first", "late", "late")
    ]
    assert applied == [True, True, False]
    assert rows(summary.features(keyed_table.read())) == [
        (1, 2, 20.0, -2, -1, "kept"),
        (2, 2, None, -3, -1, None),
        (3, 2, None, -1, 0, "new"),
    ]


def test_applicant_merge_preserves_labels_and_is_idempotent(spark, table, tmp_path):
    store = ApplicantStore(spark, str(tmp_path))
    store.load(
        table("sk_id_curr bigint, target int, x double", (1, 1, 1.0), (2, 0, 2.0)),
        "load",
    )
    for batch in ("monday", "monday", "tuesday"):
        store.merge(table("sk_id_curr bigint, x double", (2, None), (3, 3.0)), batch)
        assert rows(store.read()) == [
            (1, 1, 1.0, "unchanged"),
            (2, 0, None, "updated"),
            (3, None, 3.0, "inserted"),
        ]


def test_scratch_folder_cleanup_preserves_sibling_directories(spark):
    sibling_dir = Path(files.unique_folder_path(spark, "kept"))
    sibling_dir.mkdir(parents=True)
    with files.scratch_folder(spark, "kept") as scratch_dir:
        files.write_bytes(spark, f"{scratch_dir}/file", b"content")
        assert scratch_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert sibling_dir.exists() and not Path(scratch_dir).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
