"""Model persistence, so a model can be fitted once and used to score many corpora in later runs.

A model is stored as a directory on any Spark-accessible file system, with its arrays and scalars in
``arrays.npz`` and any DataFrames as Parquet. Nothing is pickled, so loading does not execute code.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import is_dataclass
from typing import Any, TypeVar, get_type_hints

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazeline.llm.arrays import pack, unpack
from hazeline.sources.filesystem import exists, read_bytes, write_bytes

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Save a language, toxicity or quality model to a new directory. The arrays are written last, marking completion."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already; choose another folder")
    arrays = {}
    for name, value in _flatten_fields(model, ""):
        if isinstance(value, DataFrame):
            value.write.parquet(f"{path}/{name}.parquet")
        elif isinstance(value, pa.Array):
            arrays[name], arrays[f"{name}.offsets"] = unpack(value, np.uint8)
        elif isinstance(value, (np.ndarray, int, float)):
            arrays[name] = value
    np.savez_compressed(buffer := io.BytesIO(), **arrays)
    write_bytes(spark, f"{path}/arrays.npz", buffer.getvalue())


def load_model(
    spark: SparkSession, model_class: type[Model], path: str, **expressions: Any
) -> Model:
    """Load a saved model. Column expressions are not persisted, so pass a quality model's ``metadata`` again."""
    arrays = np.load(io.BytesIO(read_bytes(spark, f"{path}/arrays.npz")))

    def load_field(name: str, field_type: type) -> Any:
        if name in expressions:
            return expressions[name]
        if is_dataclass(field_type):
            fields = get_type_hints(field_type).items()
            return field_type(
                *(
                    load_field(f"{name}.{field}".lstrip("."), child_type)
                    for field, child_type in fields
                )
            )
        if field_type is DataFrame:
            return spark.read.parquet(f"{path}/{name}.parquet")
        if field_type is pa.Array:
            return pack(arrays[name], arrays[f"{name}.offsets"]).cast(pa.string())
        return arrays[name] if field_type is np.ndarray else arrays[name].item()

    return load_field("", model_class)


def _flatten_fields(value: Any, name: str) -> Iterator[tuple[str, Any]]:
    if not is_dataclass(value):
        yield name, value
        return
    for field in get_type_hints(type(value)):
        yield from _flatten_fields(getattr(value, field), f"{name}.{field}".lstrip("."))
