"""Remove long byte strings that occur earlier in the corpus.

Windows of bytes are hashed and grouped in runs around anchors, places that are
chosen by their content alone. Equal strings have the same anchors, so only runs
that share one are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blendrec.llm import repeats

MIN_BYTES = 100


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Every document without the bytes inside a ``min_bytes`` string that also starts earlier.

    Earlier is in a document with a smaller doc_id or before it in the same
    one. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs)
    and kept, the remaining bytes, which may part a character. Null and empty
    texts have no bytes; a null id is lowest; rows equal in id and text are
    one document and give the same result; other columns are not used.
    """
    units = repeats.Units(repeats.byte_values, min_bytes, max(1, min_bytes * 2 // 5), within_documents=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "places")), strict=True):
                gone = repeats.covered(places, len(text), units)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                rows.append((doc, len(text), len(text) - len(kept), spans, kept))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else [[]] * 5, ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    cleaned = repeats.repeated_places(docs, units).mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.select(repeats.original_id().alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
