"""Base class and persistence for this library's estimators and transformers."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import fields
from functools import reduce
from importlib import import_module

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from regiocast.sources.files import Location

# Spark ML pipelines read the class name of a saved stage from this file.
_METADATA_FILE = "metadata/part-00000"


class Stage(Params, MLReadable, MLWritable):
    """A Spark ML stage whose parameters and fitted state are dataclass fields.

    It can be saved alone or inside a ``Pipeline``. A field may hold JSON values, a DataFrame
    (saved as Parquet), a NumPy array (saved as a list), another stage, or a list of stages.
    """

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


def apply_stages(stages: Iterable[Transformer], df: DataFrame) -> DataFrame:
    """Apply fitted stages to a DataFrame in order."""
    return reduce(lambda acc, stage: stage.transform(acc), stages, df)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage_dir = Location(self.sparkSession, path)
        state = {
            field.name: _save_value(
                getattr(self.stage, field.name), stage_dir / field.name
            )
            for field in fields(self.stage)
        }
        metadata = {
            "class": _class_name(self.stage),
            "uid": self.stage.uid,
            "state": state,
        }
        (stage_dir / _METADATA_FILE).write_text(json.dumps(metadata))


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Stage:
        stage_dir = Location(self.sparkSession, path)
        metadata = json.loads((stage_dir / _METADATA_FILE).read_text())
        if _import_class(metadata["class"]) is not self.kind:
            raise TypeError(
                f"{path} holds a {metadata['class']}, not a {self.kind.__name__}"
            )
        state = metadata["state"]
        stage = self.kind(
            **{name: _load_value(state[name], stage_dir / name) for name in state}
        )
        stage.uid = metadata["uid"]
        return stage


def _save_value(value: object, location: Location) -> dict:
    if isinstance(value, DataFrame):
        value.write.parquet(location.path)
        return {"table": value.schema.toDDL()}
    if isinstance(value, MLWritable):
        value.write().session(location.spark).save(location.path)
        return {"stage": _class_name(value)}
    if isinstance(value, (list, tuple)) and any(
        isinstance(item, MLWritable) for item in value
    ):
        return {
            "items": [
                _save_value(item, location / str(i)) for i, item in enumerate(value)
            ]
        }
    return {"value": value.tolist() if isinstance(value, np.ndarray) else value}


def _load_value(entry: dict, location: Location) -> object:
    if "table" in entry:
        return location.spark.read.schema(entry["table"]).parquet(location.path)
    if "stage" in entry:
        return (
            _import_class(entry["stage"])
            .read()
            .session(location.spark)
            .load(location.path)
        )
    if "items" in entry:
        return [
            _load_value(item, location / str(i))
            for i, item in enumerate(entry["items"])
        ]
    return entry["value"]


def _class_name(value: object) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _import_class(qualified_name: str) -> type:
    module_name, _, class_name = qualified_name.rpartition(".")
    return getattr(import_module(module_name), class_name)
