"""Left joins that enrich each row of a table with values from a matching lookup row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendloom.functions.scalars import quote
from lendloom.operators.rollups import latest_per_key, roll_up
from lendloom.sources.tables import materialize

BROADCAST_BYTES = 32 << 20

# Conservative size estimate for one integer in a broadcast hash table.
INTEGER_BYTES = 32

# Maximum number of hot keys to salt, and the target number of salt buckets. Any other key holds
# under 1/MAX_HOT_KEYS of the rows, about as much as each bucket of a key that holds all of them.
MAX_HOT_KEYS = 1_000


def suffixed_names(
    existing_names: Iterable[str], names: Sequence[str], suffix: str
) -> list[str]:
    """Return ``names``, adding ``suffix`` to any that match an existing name, ignoring case."""
    used = {name.lower() for name in existing_names}
    result = [name + suffix if name.lower() in used else name for name in names]
    if len(used | {name.lower() for name in result}) < len(used) + len(result):
        raise ValueError(
            f"the suffix {suffix!r} does not make these names unique: {result}"
        )
    return result


def left_join_suffix(
    left: DataFrame, right: DataFrame, on: str, suffix: str
) -> DataFrame:
    """Left-join ``right``, adding ``suffix`` to its non-key columns that also exist in ``left``."""
    right_cols = [column for column in right.columns if column != on]
    names = suffixed_names(left.columns, right_cols, suffix)
    renamed_df = right.selectExpr(*map(quote, [on, *right_cols])).toDF(on, *names)
    return left.join(renamed_df, on, "left").selectExpr(
        *map(quote, [*left.columns, *names])
    )


def join_rollups(
    parents: DataFrame, key: str, rollups: Iterable[DataFrame]
) -> DataFrame:
    """Left-join several rollups. They are partitioned by the join key, so none is reshuffled."""
    for rollup in rollups:
        parents = parents.join(rollup, key, "left")
    return parents


def join_rollups_with_lineage(
    parents: DataFrame, key: str, rollups: Mapping[int, DataFrame], lineage_col: str
) -> DataFrame:
    """Apply ``join_rollups`` to rollups numbered from 1, recording which join produced each row.

    ``lineage_col`` is 0 for an original parent row. For a row added by join fan-out, it is the
    highest-numbered rollup that contributed an extra match.
    """
    is_duplicate = F.row_number().over(Window.partitionBy(key).orderBy(key)) > 1
    marker_cols = {number: f"{lineage_col}_{number}" for number in rollups}
    marked_dfs = (
        df.withColumn(marker_cols[n], F.when(is_duplicate, n))
        for n, df in rollups.items()
    )
    joined_df = join_rollups(parents, key, marked_dfs)
    return joined_df.withColumn(
        lineage_col, F.greatest(F.lit(0), *marker_cols.values())
    ).drop(*marker_cols.values())


def join_labels(
    features: DataFrame, labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join labels to features. For files without a key, the join key is the row position."""
    return features.join(labels, list(keys), "left")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_bytes: int | None = None,
    deal_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join a lookup table, handling key skew in ``left``.

    ``right`` must be unique by ``on``. It is broadcast if its measured size, ``right_bytes``,
    allows. Otherwise each hot key is salted across buckets in proportion to its row count, and only
    those keys' rows in ``right`` are replicated. The salt is a hash of the ``deal_by`` columns (all
    columns by default), so it is deterministic across task retries.
    """
    on = list(on)
    if right_bytes is not None and right_bytes <= BROADCAST_BYTES:
        return left.join(F.broadcast(right), on, "left")
    key_counts_df = left.groupBy(*map(quote, on)).agg(F.count("*").alias("_rows"))
    hot_keys_df = materialize(
        key_counts_df.orderBy(F.desc("_rows")).limit(MAX_HOT_KEYS), "hot-keys"
    )
    rows_per_bucket = max(
        1, (hot_keys_df.agg(F.sum("_rows")).first()[0] or 0) // MAX_HOT_KEYS
    )
    buckets_df = hot_keys_df.withColumn(
        "_shares", F.ceil(F.col("_rows") / rows_per_bucket)
    ).drop("_rows")
    n_buckets = F.coalesce("_shares", F.lit(1))
    # Null join keys never match, so those rows can go to any partition.
    null_key_buckets = F.when(
        F.expr(" OR ".join(f"{quote(key)} IS NULL" for key in on)), MAX_HOT_KEYS
    )
    salt = F.pmod(
        F.xxhash64(*map(quote, deal_by or left.columns)),
        null_key_buckets.otherwise(n_buckets),
    )
    salted_df = left.join(F.broadcast(buckets_df), on, "left").withColumn("_salt", salt)
    replicated_df = right.join(F.broadcast(buckets_df), on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    joined_df = salted_df.drop("_shares").join(
        replicated_df.drop("_shares"), [*on, "_salt"], "left"
    )
    return joined_df.drop("_salt")


def get_latest_via_bridge(
    bridge: DataFrame,
    history: DataFrame,
    parent_key: str,
    bridge_key: str,
    order: str,
    tiebreak: Sequence[str],
    literal: bool = False,
) -> DataFrame:
    """Return the latest ``history`` row for each parent, linked through the ``bridge`` table.

    With ``literal``, the join key is instead the mean of the parent's bridge keys, which matches
    nothing if fractional and may match another parent's row. Both sides are deduplicated by key
    before the join, so long histories and duplicate links do not cause skew.
    """
    if literal:
        links_df = _get_mean_bridge_keys(bridge, parent_key, bridge_key)
    else:
        links_df = bridge.select(parent_key, bridge_key).distinct()
    candidates_df = links_df.join(
        latest_per_key(history, bridge_key, order, tiebreak), bridge_key
    )
    if literal:
        return candidates_df.select(parent_key, *candidates_df.drop(parent_key).columns)
    return latest_per_key(candidates_df, parent_key, order, tiebreak)


def _get_mean_bridge_keys(
    bridge: DataFrame, parent_key: str, bridge_key: str
) -> DataFrame:
    """Return each parent's mean bridge key if it is an integer. Decimal sums avoid precision loss."""
    exact_sum = f"sum(CAST({quote(bridge_key)} AS DECIMAL(28, 0)))"
    sums_df = roll_up(
        bridge, parent_key, {"_sum": exact_sum, "_n": f"count({quote(bridge_key)})"}
    )
    return sums_df.filter("_sum % _n = 0").selectExpr(
        parent_key, f"_sum DIV _n AS {quote(bridge_key)}"
    )


def join_latest_via_bridge(
    parent: DataFrame,
    bridge: DataFrame,
    history: DataFrame,
    parent_key: str,
    bridge_key: str,
    order: str,
    tiebreak: Sequence[str],
    literal: bool = False,
    suffix: str = "_latest",
) -> DataFrame:
    """Left-join each parent row to its latest history row from ``get_latest_via_bridge``."""
    latest_df = get_latest_via_bridge(
        bridge, history, parent_key, bridge_key, order, tiebreak, literal
    )
    return left_join_suffix(parent, latest_df, parent_key, suffix)
