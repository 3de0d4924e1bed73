"""A fitted encoding of categories and numbers that is saved together with its model.

The stages are plain Spark ML transformers, so ``PipelineModel.save`` writes levels, fill values and
coefficients into one folder, and a later session scores new rows from that folder alone. Indicator
slots are sparse: a column may have any number of levels that a model can have coefficients for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from tessera.operators.encode import category_codebook, collect_levels


def _quoted(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fill_stage(values: Mapping[str, object]) -> Transformer:
    """Replaces NULL in some columns by fixed values."""
    filled = ", ".join(
        f"coalesce(`{c}`, {_quoted(v) if isinstance(v, str) else repr(v)}) AS `{c}`" for c, v in values.items())
    return SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(f'`{c}`' for c in values)}), {filled} FROM __THIS__")


def encoding_stages(
    rows: DataFrame, categories: Sequence[str], numbers: Sequence[str] = (), out: str = "features",
) -> tuple[list[Transformer], list[str]]:
    """Stages that turn rows into vectors, fitted on ``rows``, and the name of each vector slot.

    A category with k levels gets k - 1 slots, most frequent level first, named ``<column>_<level>``. The
    rarest level and values not seen in ``rows`` are all zeros, as is NULL. The numbers follow.
    """
    levels = collect_levels(category_codebook(rows, categories)) if categories else {}
    slots = [(c, level) for c in categories for level in levels.get(c, [])[:-1]]
    stages: list[Transformer] = []
    if slots:
        marks = ", ".join(f"concat('{i}=', `{c}`)" for i, c in enumerate(categories))
        place = {c: i for i, c in enumerate(categories)}
        stages = [
            SQLTransformer(statement=f"SELECT *, array_compact(array({marks})) AS _marks FROM __THIS__"),
            CountVectorizerModel.from_vocabulary(
                [f"{place[c]}={level}" for c, level in slots], inputCol="_marks", outputCol="_slots"),
        ]
    doubles = ", ".join(f"CAST(`{c}` AS DOUBLE) AS _number{i}" for i, c in enumerate(numbers))
    if numbers:
        stages.append(SQLTransformer(statement=f"SELECT *, {doubles} FROM __THIS__"))
    inputs = (["_slots"] if slots else []) + [f"_number{i}" for i in range(len(numbers))]
    stages.append(VectorAssembler(inputCols=inputs, outputCol=out))
    return stages, [f"{c}_{level}" for c, level in slots] + list(numbers)


def encode_rows(rows: DataFrame, stages: Sequence[Transformer]) -> DataFrame:
    return PipelineModel(list(stages)).transform(rows)
