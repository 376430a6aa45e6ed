"""Quality rules for whole texts: fixed counts, and closeness to a trusted corpus.

Closeness is the log-likelihood ratio of a text's hashed n-grams between a
multinomial of the trusted texts and one of the whole raw corpus, for each
n-gram. Both are counted over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendrec.llm.ngrams import BUCKETS, hashed_ngrams
from blendrec.llm.texts import field, map_texts, slices

#: Texts whose n-grams are on average this much likelier in the raw corpus are dropped.
MIN_RATIO = -0.2
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: Occurrences that every n-gram is given in both corpora, so that rare ones decide little.
PRIOR = 10
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside any run of ``window`` words that the text has more than once."""
    if len(words) <= window:
        return 0
    value = np.zeros(len(words) - window + 1, np.uint64)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for i in range(window):
        value = value * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(value)]
    order = np.argsort(value)
    same = value[order[1:]] == value[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges[again] += 1
    edges[again + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``MEASURES``; words are parted by ASCII white space."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), len(b"".join(words).decode()), symbols, len(lines) - len(set(lines)), repeated_words(words)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per n-gram bucket, log of its share in trusted texts over its share in all texts.

    ``trusted`` lists the doc_ids of the trusted texts. Without any, all are 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                good = batch.column(1).slice(lo, hi - lo).to_pylist()
                for own, known in zip(hashed_ngrams(batch.column(0).slice(lo, hi - lo).to_pylist()), good, strict=True):
                    counts = np.bincount(own, minlength=BUCKETS) if len(own) > BUCKETS // 8 else None
                    for row in totals[: 1 + known]:
                        if counts is None:
                            np.add.at(row, own, 1)
                        else:
                            row += counts
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], ["bucket", "raw", "target"])

    known = trusted.where("doc_id is not null").select("doc_id").distinct().withColumn("_known", F.lit(True))
    # The same plan for few and for many trusted texts: both sides are shuffled once.
    marked = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(known.hint("merge"), "doc_id", "left")
    counted = marked.select("text", F.coalesce("_known", F.lit(False)).alias("known")).mapInArrow(count, "bucket long, raw long, target long")
    # One row per bucket, whatever the size of the corpus.
    rows = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect()
    totals = np.zeros((2, BUCKETS))
    for r in rows:
        totals[:, r.bucket] = r.raw, r.target
    raw, target = totals
    if not target.any():
        return np.zeros(BUCKETS)
    expected = raw * target.sum() / raw.sum()
    return np.log((target + PRIOR) / (expected + PRIOR))


def apply_rules(docs: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO, keep: list[str] | None = None) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Adds the counts in ``MEASURES``, ``base_failed`` (too few words, or too
    many in repeated passages), ``ratio`` (mean log-likelihood ratio of its
    n-grams) and ``kept``. Null and empty texts have no words and fail;
    repeated rows are judged alike; results replace columns of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, trusted))

    def start():
        def work(texts: list) -> tuple:
            counts = list(zip(*map(measure, texts), strict=True))
            return *counts, [float(shared.value[own].mean()) if len(own) else 0.0 for own in hashed_ngrams(texts)]

        return work

    results = [*(field(m, "long") for m in MEASURES), field("ratio", "double")]
    keep = [c for c in (keep or docs.columns) if c not in ("base_failed", "kept")]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return map_texts(docs, keep, results, start).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= min_ratio))
