"""Persistence support shared by all fitted stages."""

from __future__ import annotations

from abc import abstractmethod
from typing import Self

from pyspark.ml import Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from lendloom.sources.files import read_json, write_json


class FittedStage(Model, MLWritable, MLReadable):
    """A model that can be saved to a folder, standalone or as part of a ``PipelineModel``.

    State that grows with the data is stored in Parquet tables and the rest in a JSON file. Saving
    overwrites any previous state. The JSON state is cleared first and written last, so an
    interrupted save fails to load instead of mixing old and new state.
    """

    @abstractmethod
    def _save_state(self, spark: SparkSession, path: str) -> dict:
        """Write any tables under ``path`` and return the state to store in the JSON file."""

    @classmethod
    @abstractmethod
    def _load_state(cls, spark: SparkSession, path: str, state: dict) -> Self:
        """Restore the stage from the tables and state produced by ``_save_state``."""

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


def _class_name(stage_class: type) -> str:
    return f"{stage_class.__module__}.{stage_class.__name__}"


class _Writer(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        metadata = {"class": _class_name(type(self.stage)), "uid": self.stage.uid}
        write_json(self.sparkSession, f"{path}/metadata", metadata)
        metadata["state"] = self.stage._save_state(self.sparkSession, path)
        write_json(self.sparkSession, f"{path}/metadata", metadata)


class _Reader(MLReader):
    def __init__(self, stage_class: type[FittedStage]):
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> FittedStage:
        metadata = read_json(self.sparkSession, f"{path}/metadata")
        if metadata["class"] != _class_name(self.stage_class):
            raise ValueError(f"{path} holds a {metadata['class']}")
        if "state" not in metadata:
            raise ValueError(f"the save to {path} did not finish")
        return self.stage_class._load_state(self.sparkSession, path, metadata["state"])
