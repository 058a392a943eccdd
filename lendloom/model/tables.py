"""Serialize a network to two tables and load it back.

``model_inputs`` has one row per continuous feature, with its ``center`` and ``spread``, and one per
category of a categorical feature, with its ``embedding``; ``first_slot`` is the feature's offset in
the input vector. ``model_units`` has one row per unit, with its incoming weights, bias and batch
normalization parameters.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendloom.model.arithmetic import Layer, NetworkShape
from lendloom.model.inputs import InputLayer
from lendloom.model.recipe import TrainingConfig
from lendloom.session import run_concurrently
from lendloom.sources.tables import MAX_COLUMNS, collect_bounded, create_small_dataframe
from lendloom.stages.catalog import CATEGORICAL, CONTINUOUS, KINDS
from lendloom.stages.scaling import ScalingParams
from lendloom.stages.vocabulary import Vocabulary

INPUTS, UNITS = "model_inputs", "model_units"
INPUTS_SCHEMA = (
    "feature string, category string, kind string, first_slot int, center double, spread double, "
    "embedding array<double>"
)
UNITS_SCHEMA = (
    "layer_no int, unit_no int, weights array<double>, bias double, gamma double, beta double, "
    "moving_mean double, moving_variance double"
)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(f"the saved model does not fit together: {message}")


def get_input_layout(inputs_df: DataFrame) -> list[Row]:
    """Validate and return features in slot order, with ``width``, ``n_labels`` and ``n_bytes``."""
    width_expr = f"IF(kind = '{CATEGORICAL}', size(embedding), 1) AS width"
    placement_expr = f"struct(first_slot, kind, {width_expr})"
    per_feature_df = inputs_df.groupBy("feature").agg(
        F.expr(f"min({placement_expr}) AS placement"),
        F.expr(f"min({placement_expr}) = max({placement_expr}) AS is_uniform"),
        F.expr("min(center) AS center"),
        F.expr("min(spread) AS spread"),
        F.expr("count(*) AS n_labels"),
        F.expr("sum(8L * size(embedding) + octet_length(category) + 64) AS n_bytes"),
    )
    layout = collect_bounded(
        per_feature_df.select("*", "placement.*"), MAX_COLUMNS, "model features"
    )
    layout.sort(key=lambda slot: slot.first_slot)
    next_slot = 0
    for slot in layout:
        _require(
            slot.is_uniform and slot.kind in KINDS,
            f"the rows of {slot.feature} disagree",
        )
        _require(
            slot.first_slot == next_slot,
            f"{slot.feature} should start at slot {next_slot}",
        )
        if slot.kind == CONTINUOUS:
            _require(
                slot.n_labels == 1 and slot.spread > 0,
                f"{slot.feature} has no single scale",
            )
        next_slot += slot.width
    return layout


def from_tables(
    inputs_df: DataFrame, units_df: DataFrame, recipe: TrainingConfig
) -> tuple[InputLayer, NetworkShape, np.ndarray]:
    """Load a network, validating its size and dimensions before collecting it to the driver."""
    spark = inputs_df.sparkSession
    sizing_tasks = [lambda: get_input_layout(inputs_df), lambda: _layer_sizes(units_df)]
    layout, layers = run_concurrently(spark, sizing_tasks)
    continuous = [slot for slot in layout if slot.kind == CONTINUOUS]
    categorical = [slot for slot in layout if slot.kind == CATEGORICAL]
    shape = NetworkShape(
        len(continuous),
        tuple((slot.n_labels, slot.width) for slot in categorical),
        tuple(layer.n_units for layer in layers),
    ).within(recipe)
    _require(shape.units[-1:] == (1,), "the last layer must have one unit")
    for layer, fan_in in zip(layers, (shape.n_inputs, *shape.units)):
        matches_fan_in = layer.fewest == layer.most == fan_in
        _require(
            matches_fan_in,
            f"layer {layer.layer_no} must have {fan_in} weights per unit",
        )

    input_rows, unit_rows = run_concurrently(
        spark, [inputs_df.collect, units_df.collect]
    )
    embeddings = {slot.feature: {} for slot in layout}
    for row in sorted(input_rows, key=lambda row: row.category):
        embeddings[row.feature][row.category] = row.embedding
    values = np.zeros(shape.size)
    weights = shape.unpack(values)
    for table, slot in zip(weights.embeddings, categorical):
        _require(
            len(embeddings[slot.feature]) == slot.n_labels,
            f"{slot.feature} repeats a category",
        )
        table[:] = list(embeddings[slot.feature].values())
    unit_rows.sort(key=lambda row: (row.layer_no, row.unit_no))
    for layer, (_, rows) in zip(
        weights.layers, groupby(unit_rows, key=lambda row: row.layer_no)
    ):
        _load_layer_weights(layer, list(rows))
    # In memory, numeric features precede embeddings regardless of their saved slot order.
    slot_order = [
        s.first_slot + i for s in (*continuous, *categorical) for i in range(s.width)
    ]
    weights.layers[0].kernel[:] = weights.layers[0].kernel[slot_order]
    _require(bool(np.isfinite(values).all()), "some values are missing or infinite")

    scalings = {
        slot.feature: ScalingParams(slot.center, slot.spread) for slot in continuous
    }
    vocabulary = Vocabulary.of(
        {slot.feature: list(embeddings[slot.feature]) for slot in categorical}
    )
    return InputLayer(scalings, vocabulary), shape, values


def _layer_sizes(units_df: DataFrame) -> list[Row]:
    sizes_df = units_df.groupBy("layer_no").agg(
        F.count("*").alias("n_units"),
        F.min(F.size("weights")).alias("fewest"),
        F.max(F.size("weights")).alias("most"),
    )
    return sorted(collect_bounded(sizes_df, MAX_COLUMNS, "layers"))


def _load_layer_weights(layer: Layer, units: list[Row]) -> None:
    is_sequential = [unit.unit_no for unit in units] == list(range(len(units)))
    _require(
        is_sequential, f"the units of layer {units[0].layer_no} are not numbered from 0"
    )
    layer.kernel[:] = np.array([unit.weights for unit in units], float).T
    for name in Layer._fields[1:]:
        getattr(layer, name)[:] = np.array([unit[name] for unit in units], float)


def build_inputs_table(
    spark: SparkSession, inputs: InputLayer, shape: NetworkShape, values: np.ndarray
) -> DataFrame:
    """Build the ``model_inputs`` table, with numeric features before embeddings."""
    scalings = enumerate(inputs.scalings.items())
    rows = [
        (feature, "", CONTINUOUS, slot, *scaling, [])
        for slot, (feature, scaling) in scalings
    ]
    slot = len(rows)
    embeddings = shape.unpack(values).embeddings
    for (feature, categories), table in zip(
        inputs.vocabulary.listed.items(), embeddings
    ):
        for category, vector in zip(categories, table.tolist()):
            rows.append(
                (feature, category, CATEGORICAL, slot, *ScalingParams(), vector)
            )
        slot += table.shape[1]
    return create_small_dataframe(spark, rows, INPUTS_SCHEMA)


def build_units_table(
    spark: SparkSession, shape: NetworkShape, values: np.ndarray
) -> DataFrame:
    """Build the ``model_units`` table, with layers numbered from 1 and units from 0."""
    rows = (
        (layer_no, unit_no, *unit)
        for layer_no, (kernel, *vectors) in enumerate(
            shape.unpack(values).layers, start=1
        )
        for unit_no, unit in enumerate(
            zip(kernel.T.tolist(), *(v.tolist() for v in vectors))
        )
    )
    return create_small_dataframe(spark, rows, UNITS_SCHEMA)
