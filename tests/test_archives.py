import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from lendloom.queries.streams import stream_ingest_archives
from lendloom.sources import folders
from lendloom.sources.delivery_store import DeliveryStore, table_name
from tests import by_hand
from tests.by_hand import build_zip
from tests.support import assert_matches_sql, data_dir, rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def archives(folder):
    return pq.read_table(f"{folder}/source_archives.parquet").to_pylist()


@pytest.fixture
def schemas(spark):
    ddl_by_member = {"A.csv": "id bigint, x double", "b.csv": "id int"}
    return {member: StructType.fromDDL(ddl) for member, ddl in ddl_by_member.items()}


LEDGER_ROWS = [
    (1, "a", "single", 2, 1, 1),
    (1, "b", "single", 0, 0, 0),
    (2, "a", "bundle", 1, 0, 0),
    (2, "b", "bundle", 1, 0, 0),
    *(
        (delivery_id, name, "rejected", 0, 0, 0)
        for delivery_id in (3, 4, 5)
        for name in "ab"
    ),
]


def test_reads_archives_from_folders(spark, schemas, tmp_path):
    input_dir = tmp_path / "in box"
    (input_dir / "12").mkdir(parents=True)
    (input_dir / "bundle.zip").write_bytes(
        build_zip({"A.csv": "ID,X\n1,2", "b.csv": "ID\n5"})
    )
    (input_dir / "12" / "bundle.zip").write_bytes(
        build_zip({"A.csv": "ID,X\n3,4", "b.csv": "ID"})
    )
    store = DeliveryStore(spark, str(tmp_path / "out"), schemas)
    store.ingest(folders.read_archive_folder(spark, str(input_dir)))
    assert rows(store.table("a")) == [
        (0, 0, "bundle", 1, 2.0),
        (12, 0, "bundle", 3, 4.0),
    ]
    assert rows(store.table("b")) == [(0, 0, "bundle", 5)]


def test_ingested_record_counts_match_reference(spark, folder, archives):
    expected = []
    for delivery_id, file_name, content in map(dict.values, archives):
        csv_members = by_hand.extract_csv_members(content)
        if csv_members is None:
            expected.append((delivery_id, file_name, "", False, 0, 0))
        for member, text in (csv_members or {}).items():
            header, records = by_hand.parse_csv(text)
            n_malformed = sum(len(record) != len(header) for record in records)
            expected.append(
                (delivery_id, file_name, member, True, len(records), n_malformed)
            )
    assert rows(stream_ingest_archives(spark, folder)) == sorted(expected)
