import csv
import io
import struct
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from lendloom.sources import csv_text, record_runs
from lendloom.sources.csv_files import sink_csv
from tests import by_hand
from tests.support import rows

FILES_SCHEMA = "export_id bigint, file_name string, file_text string"
KEYS = ["export_id", "file_name"]

# Synthetic files covering the edge cases of the CSV dialect.
EDGE_CASE_FILES = [
    "a\n1\nNA\n\n2.5",
    '\ufeff,"b,1",\r\n1,"x ""y""\r\nz",\\\r\n\r\n"2", padded ,"NA"\r\n',
    "a,b\n1\n1,2,too long\n3,4\n3,4\n",
    "big,real,hex,word,blank\n9223372036854775808,1.0,0x1p3,Infinity,\n+1,-0.5e3,1d, 1,\n",
    'a,b\n5" disk,x\n"closed"tail,""\n',
    "no whole part,no fraction\n.5,5.\n",
    "only,header",
    "",
]


def get_actual_and_expected_cells(table, texts):
    files = [(i, "f.csv", text) for i, text in enumerate(texts)]
    expected = sorted(cell for file in files for cell in by_hand.cells(*file))
    return rows(csv_text.scan_csv_cells(table(FILES_SCHEMA, *files), KEYS)), expected


@pytest.mark.parametrize("block", [5000, 1], ids=["whole files", "tiny blocks"])
def test_parsing_edge_case_files_matches_stdlib_csv(table, monkeypatch, block):
    monkeypatch.setattr(record_runs, "BLOCK_CHARACTERS", block)
    actual, expected = get_actual_and_expected_cells(table, EDGE_CASE_FILES)
    assert actual == expected


TEXT_FRAGMENTS = st.sampled_from(
    ["1", "a", "é", " ", ",", ",", '"', '""', "\n", "\r\n", "\\", "NA", "."]
)
TEXTS = st.lists(TEXT_FRAGMENTS, max_size=30).map("".join)


@settings(max_examples=4)
@given(st.lists(TEXTS, min_size=40, max_size=40))
def test_parsing_arbitrary_text_matches_stdlib_csv(table, texts):
    actual, expected = get_actual_and_expected_cells(table, texts)
    assert actual == expected


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 9))
def test_records_are_independent_of_block_size(text, block_size):
    def read_records():
        return list(
            chain.from_iterable(
                record_runs.iter_record_chunks(io.StringIO(text, newline=""))
            )
        )

    expected = read_records()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(record_runs, "BLOCK_CHARACTERS", block_size)
        assert read_records() == expected


def test_long_quoted_field_is_not_truncated(table):
    value = 'x"y,\n' * 100_000
    (cell,), _ = get_actual_and_expected_cells(
        table, ['a\n"' + value.replace('"', '""') + '"\n']
    )
    assert cell[-1] == value


def test_merges_files_with_different_schemas_into_typed_table(table):
    files_df = table(
        FILES_SCHEMA, (1, "f", "a,b\n1,x\n2\n9,9,9\n"), (2, "f", "b,c,a\ny,0.5,NA")
    )
    merged_df = csv_text.scan_csv(csv_text.read_text_blocks(files_df, KEYS)).drop(
        "file_name"
    )
    assert merged_df.dtypes[2:] == [("a", "bigint"), ("b", "string"), ("c", "double")]
    assert rows(merged_df) == [
        (1, 0, 1, "x", None),
        (1, 1, 2, None, None),
        (2, 0, None, "y", 0.5),
    ]


def test_flags_malformed_records_and_preserves_row_position(table):
    text = "X,Extra,ID\n1e2,a,+7\nNA,a,8\n1,a\n1,a,\n1,a,1.0\n 1,a,1\n1,a,2147483648\n"
    blocks_df = csv_text.read_text_blocks(table(FILES_SCHEMA, (1, "f", text)), KEYS)
    parsed_df = csv_text.parse_typed_records(
        blocks_df, StructType.fromDDL("id int, x double")
    )
    valid_df = parsed_df.filter("reason IS NULL").select(
        "row_ord", "id", "x", "n_missing"
    )
    assert rows(valid_df) == [(0, 7, 100.0, 0), (1, 8, None, 1)]
    assert rows(
        parsed_df.filter("reason IS NOT NULL").select("row_ord", "reason", "record")
    ) == [
        (2, "2 fields instead of 3", "1,a"),
        (3, "missing or unfit value in id", "1,a,"),
        (4, "missing or unfit value in id", "1,a,1.0"),
        (5, "missing or unfit value in x", " 1,a,1"),
        (6, "missing or unfit value in id", "1,a,2147483648"),
    ]


def test_export_round_trips_and_overwrites_previous_output(table, tmp_path):
    texts = ["NULL", " a ", '""', '\\"', "a\r\nb", "a\rb", "#x", *'"\\\n\0\t🚚,']
    numbers = [
        struct.unpack("d", bytes([i * 17 + 1] * 8))[0] for i in range(len(texts))
    ]
    data = list(zip(texts, range(len(texts)), numbers))
    ddl = "s string, i int, `x y` double"
    path = tmp_path / "new" / "export"
    sink_csv(table(ddl, ("earlier", -5, 0.0)).repartition(4), str(path))
    written_df = sink_csv(
        table(ddl, *data, ("", -1, float("nan"))).repartition(2), str(path)
    )
    assert rows(written_df) == [*sorted(data), (None, -1, None)]
    parts = [list(csv.reader(part.open(newline=""))) for part in path.glob("*.csv")]
    assert [part[0] for part in parts] == [["s", "i", "x y"]] * 2
    assert sorted(record[0] for part in parts for record in part[1:]) == sorted(
        [*texts, ""]
    )
