import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, settings
from pyspark.sql import SparkSession

from lendloom.plans.schemas import NEW_APPLICATIONS, SOURCE_TABLES
from lendloom.session import configured
from lendloom.sources.files import get_shared_folder
from lendloom.sources.tables import create_small_dataframe
from tests.support import data_dir

# Synthetic edge-case values for string columns.
EDGE_CASE_LABELS = [
    None,
    "",
    "NULL",
    " padded ",
    "it's ${x}",
    'a,"b"\\\n',
    "Ｚ",
    "🚚",
    "NO_HISTORY",
]

# Shrinking a failing example would take thousands of Spark jobs.
settings.register_profile(
    "spark", deadline=None, database=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda ddl, *rows: create_small_dataframe(spark, rows, ddl)


@pytest.fixture
def outputs(spark):
    """Find the single output directory with a given prefix that was created during the test."""
    shared_dir = Path(get_shared_folder(spark)) / "lendloom"
    existing_dirs = set(shared_dir.glob("*"))

    def find_output_dir(prefix):
        (output_dir,) = set(shared_dir.glob(f"{prefix}-{'?' * 32}")) - existing_dirs
        return output_dir

    return find_output_dir


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcasts to keep small test data distributed."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf):
        yield


def _inject_edge_cases(rows, schema, rng):
    for row in rows:
        for field in schema:
            if field.type == pa.string() and rng.random() < 0.05:
                row[field.name] = rng.choice(EDGE_CASE_LABELS)
            elif field.type == pa.float64() and rng.random() < 0.02:
                row[field.name] = rng.choice(
                    [None, float("nan"), 0.0, 1.0, 0.5, -3.0, 7.0]
                )
            elif field.name in ("o_custkey", "o_orderdate") and rng.random() < 0.2:
                row[field.name] = None


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Copy the smallest dataset, adding nulls, NaNs, edge-case labels, duplicates and key skew."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(7)
    dirty_tables = [*SOURCE_TABLES, NEW_APPLICATIONS, "customer", "orders", "lineitem"]
    tables = {
        name: pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
        for name in [*dirty_tables, "model_inputs", "model_units"]
    }
    rows = {name: source.to_pylist() for name, source in tables.items()}
    for name in dirty_tables:
        _inject_edge_cases(rows[name], tables[name].schema, rng)
    hot_key = rows["application_train"][0]["sk_id_curr"]
    rows["application_train"][1]["target"] = 2
    rows["application_new"][0]["sk_id_curr"] = hot_key
    for name in ("installments_payments", "pos_cash_balance", "credit_card_balance"):
        for row in rows[name][::3]:
            row["sk_id_curr"] = hot_key
    for name in ("previous_application", "bureau", "installments_payments", "lineitem"):
        rows[name] += rows[name][:20] + rows[name][:1] * 150
    for name, source in tables.items():
        rng.shuffle(rows[name])
        pq.write_table(
            pa.Table.from_pylist(rows[name], source.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
