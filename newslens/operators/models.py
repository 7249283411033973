"""Running a supplied Python model over a text column in Arrow batches.

The model is built by a picklable factory the first time a Python worker
needs it and reused for every later batch on that worker, so weights load
once per worker, not per row or per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOADED: dict[str, object] = {}


@dataclass(frozen=True)
class ModelSpec:
    """A model to run on executors.

    ``factory()`` returns an object whose ``predict(list[str])`` returns one
    result per text: a ``(label, score)`` pair for sentiment, or a list of
    ``(label, text)`` pairs for entity extraction. ``key`` names the model
    in the per-worker cache.
    """

    key: str
    factory: Callable[[], object]
    batch_size: int = 256


def _model(spec: ModelSpec):
    if spec.key not in _LOADED:
        _LOADED[spec.key] = spec.factory()
    return _LOADED[spec.key]


def _to_records(result, return_type: T.DataType):
    if isinstance(return_type, T.StructType):
        names = [f.name for f in return_type.fields]
        return None if result is None else dict(zip(names, result))
    if isinstance(return_type, T.ArrayType) and isinstance(return_type.elementType, T.StructType):
        names = [f.name for f in return_type.elementType.fields]
        return [dict(zip(names, item)) for item in (result or [])]
    return result


def _predict_all(spec: ModelSpec, texts: pd.Series) -> list:
    model = _model(spec)
    values = texts.where(texts.notna(), "").tolist()
    out = []
    for i in range(0, len(values), spec.batch_size):
        out.extend(model.predict(values[i:i + spec.batch_size]))
    return out


def batched_model_column(spec: ModelSpec, text: Column, return_type: T.DataType) -> Column:
    """Apply ``spec``'s model to ``text`` with an iterator pandas UDF."""
    if isinstance(return_type, T.StructType):
        names = [f.name for f in return_type.fields]

        def run_struct(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                records = [_to_records(r, return_type) for r in _predict_all(spec, texts)]
                yield pd.DataFrame.from_records(records, columns=names)

        return F.pandas_udf(run_struct, returnType=return_type)(text)

    def run_values(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_to_records(r, return_type) for r in _predict_all(spec, texts)])

    return F.pandas_udf(run_values, returnType=return_type)(text)
