"""Shared plumbing: Arrow-batched work on whole texts, document keys and staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendrec import session

#: Text handed to a worker function at once; a longer single text goes alone.
#: Workers stay alive between steps and keep much of the memory that they once took.
SLICE_BYTES = 1 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, stop) row ranges of about ``limit`` bytes of text each."""
    start = size = 0
    for i, n in enumerate(pa.compute.binary_length(texts).fill_null(0).to_pylist()):
        if size and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if len(texts) > start:
        yield start, len(texts)


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    results: Sequence[T.StructField],
    start: Callable[[], Callable[[list], Sequence]],
    text: str = "text",
) -> DataFrame:
    """Columns ``keep`` of every row plus ``results`` computed from its whole text.

    ``start`` is called once per task and returns a function from a list of
    texts (UTF-8 bytes, or None) to one list or Arrow array per result
    column. A result replaces a kept column of the same name.
    """
    names = [f.name for f in results]
    kept = [c for c in keep if c not in names]
    row = T.StructType([T.StructField(f"c{i}", docs.schema[c].dataType) for i, c in enumerate(kept)])
    types = pa_types(results)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            texts = batch.column(1)
            for lo, hi in slices(texts):
                values = work(texts.slice(lo, hi - lo).to_pylist())
                arrays = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *arrays], ["_row", *names])

    packed = F.struct(*(docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(kept)))
    out = docs.select(packed.alias("_row"), docs[f"`{text}`"].cast("binary").alias("_text")).mapInArrow(
        run, T.StructType([T.StructField("_row", row), *results])
    )
    return out.select(*(F.col("_row")[f"c{i}"].alias(c) for i, c in enumerate(kept)), *(F.col(f"`{n}`") for n in names))


def where_text(docs: DataFrame, start: Callable[[], Callable[[list], Sequence]], text: str = "text") -> DataFrame:
    """The rows, unchanged, whose whole text passes.

    ``start`` is called once per task and returns a function from a list of
    texts (UTF-8 bytes, or None) to a truth value for each. Only the texts are
    handed over, once; the rows stay where they are.
    """

    @F.arrow_udf(returnType=T.BooleanType())
    def passes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for texts in batches:
            yield pa.array([bool(ok) for lo, hi in slices(texts) for ok in work(texts.slice(lo, hi - lo).to_pylist())], pa.bool_())

    return docs.where(passes(docs[f"`{text}`"].cast("binary")))


def pa_types(fields: Sequence[T.StructField]) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in fields]


def field(name: str, kind: str) -> T.StructField:
    """A nullable column from its SQL type name."""
    return T.StructField(name, T._parse_datatype_string(kind) if "<" in kind else T._parse_datatype_string(f"x {kind}")[0].dataType)


def keyed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(_id, _hash, text): a never-null key of every document.

    A null id sorts before all others. Rows that share an id are told apart
    by a hash of their text; rows equal in both are one document delivered
    more than once.
    """
    return docs.select(id_key(docs[f"`{doc_id}`"]).alias("_id"), text_key(docs[f"`{text}`"]).alias("_hash"), docs[f"`{text}`"].alias("text"))


def id_key(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(-(2**63)))


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it from there.

    Later steps then never recompute it, and the loss of an executor costs
    only that executor's running tasks.
    """
    path = session.run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
