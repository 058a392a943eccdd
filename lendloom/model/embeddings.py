"""Apply a saved input layer with DataFrame joins, for use outside the network.

``inputs_df`` is a ``model_inputs`` table (see ``model.tables``). Only its layout, one row per
feature, is collected to the driver. Embeddings use a broadcast join if their measured size allows
and a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.functions.scalars import (
    array,
    label,
    alias_expressions,
    quote,
    scale_column,
    string_array,
)
from lendloom.model.tables import get_input_layout
from lendloom.operators.joins import lookup_join
from lendloom.operators.projections import melt, require_columns
from lendloom.stages.catalog import CATEGORICAL


def embedding_lookup(
    df: DataFrame, keys: Sequence[str], inputs_df: DataFrame
) -> DataFrame:
    """Return one ``embedding`` per key and categorical ``feature``; unknown categories get zeros."""
    layout = [slot for slot in get_input_layout(inputs_df) if slot.kind == CATEGORICAL]
    features = [slot.feature for slot in layout]
    require_columns(df, features)
    categories_df = melt(df, keys, map(label, features), "STRING").selectExpr(
        *map(quote, keys),
        "position",
        f"{string_array(features)}[position] AS feature",
        "value AS category",
    )
    embeddings_df = inputs_df.filter(F.col("kind") == CATEGORICAL).select(
        "feature", "category", "embedding"
    )
    joined_df = lookup_join(
        categories_df,
        embeddings_df,
        ["feature", "category"],
        sum(s.n_bytes for s in layout),
    )
    widths = array((str(slot.width) for slot in layout), "INT")
    return joined_df.selectExpr(
        *map(quote, keys),
        "feature",
        "embedding IS NOT NULL AS is_known",
        f"coalesce(embedding, array_repeat(0D, {widths}[position])) AS embedding",
    )


def assemble_features(
    df: DataFrame, keys: Sequence[str], inputs_df: DataFrame
) -> DataFrame:
    """Build each row's ``input_vector`` from scaled numeric features and embeddings in slot order."""
    layout = get_input_layout(inputs_df)
    require_columns(df, (slot.feature for slot in layout))
    # Each segment is a run of adjacent numeric features, or a category to replace with its embedding.
    segments, categorical_slots = {}, {}
    for is_categorical, group in groupby(
        layout, key=lambda slot: slot.kind == CATEGORICAL
    ):
        slots = {f"_slot_{slot.first_slot}": slot for slot in group}
        if is_categorical:
            categorical_slots |= slots
            segments |= {name: label(slot.feature) for name, slot in slots.items()}
        else:
            scaled_exprs = (
                scale_column(slot.feature, slot.center, slot.spread)
                for slot in slots.values()
            )
            segments[next(iter(slots))] = array(scaled_exprs, "DOUBLE")
    features_df = df.selectExpr(*map(quote, keys), *alias_expressions(segments))
    array_exprs = {name: name for name in segments}
    for name, slot in categorical_slots.items():
        entries_df = inputs_df.filter(F.col("feature") == slot.feature)
        embeddings_df = entries_df.selectExpr(
            f"category AS {name}", f"embedding AS {name}_vector"
        )
        features_df = lookup_join(
            features_df, embeddings_df, [name], slot.n_bytes, deal_by=keys
        )
        array_exprs[name] = f"coalesce({name}_vector, array_repeat(0D, {slot.width}))"
    vector_expr = f"concat({', '.join(array_exprs.values())}) AS input_vector"
    return features_df.selectExpr(*map(quote, keys), vector_expr)
