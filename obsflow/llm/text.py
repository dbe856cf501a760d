"""Apply a function to one text column of a DataFrame, slice by slice."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Text bytes handled at once in a task; a longer text forms a slice of its own.
SLICE_BYTES = 4 << 20

#: Splits a text into the pieces that byte-level BPE encodes one by one.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds a bounded amount of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(group)]):
        yield batch.slice(start, end - start)


def bound_batches(spark: SparkSession) -> None:
    """Pass fewer rows at a time to Python than Spark's default, since texts are long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1500")


def map_texts(
    df: DataFrame,
    column: str,
    fields: str,
    prepare: Callable[[], Callable[[list[str]], list]],
    keep_text: bool = True,
) -> DataFrame:
    """Add columns computed from a text column.

    ``prepare`` runs once per task and returns a function from a list of texts
    to one Arrow array (or list) per field.  A null text counts as empty.
    Columns of ``df`` that bear a new field's name are replaced.
    """
    new = StructType.fromDDL(fields)
    dropped = {f.name.lower() for f in new} | (set() if keep_text else {column.lower()})
    kept = [c for c in df.columns if c.lower() not in dropped]
    rows = df.select(*(df[c] for c in kept), df[column].alias("__text"))
    schema = StructType([f for f in df.schema if f.name in kept] + list(new))
    types = [to_arrow_type(f.dataType) for f in new]

    bound_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, "__text"):
                texts = pc.fill_null(part.column("__text"), "").to_pylist()
                made = [x if isinstance(x, pa.Array) else pa.array(x, t)
                        for x, t in zip(compute(texts), types)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *made], names=[f.name for f in schema])

    return rows.mapInArrow(run, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pre_tokens() -> Callable[[str], list[str]]:
    return regex.compile(PRE_TOKEN).findall
