"""Remove long word passages that occur in an earlier document.

Every run of ``min_words`` words is a window with a hash. Neighbouring windows
with the same anchor are compared as one; only where these differ are single
windows compared. Their places in the documents then give the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

from blendrec.llm import repeats

MIN_WORDS = 50


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the words inside ``min_words`` words in a row that an earlier document has too.

    Earlier documents are those with a smaller doc_id. Returns doc_id,
    n_words, n_removed and kept, the remaining words joined by spaces. Null
    and empty texts have no words; a null id is lowest; rows that share an id
    are not earlier than each other; other columns are not used.
    """
    units = repeats.Units(repeats.word_values, min_words, max(1, min_words // 5), within_documents=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "places")), strict=True):
                words = text.split()
                left = list(compress(words, ~repeats.covered(places, len(words), units))) if places else words
                rows.append((doc, len(words), len(words) - len(left), b" ".join(left).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else [[]] * 4, ["id", "n_words", "n_removed", "kept"])

    cleaned = repeats.repeated_places(docs, units).mapInArrow(cut, "id long, n_words long, n_removed long, kept string")
    return cleaned.select(repeats.original_id().alias("doc_id"), "n_words", "n_removed", "kept")
