"""Find benchmark passages in training documents with suffix arrays.

Each task takes a shard of training text, sorts its suffixes and binary
searches every benchmark suffix in them. The benchmark is a stated query set:
it is searched against all documents in blocks of bounded size.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendrec.llm.texts import field, map_texts, where_text

#: Consecutive benchmark words that count as a leak.
WINDOW_WORDS = 10
#: Benchmark text searched in one pass over the documents.
BLOCK_BYTES = 8 << 20

#: ASCII letters to lower case, other ASCII but digits to spaces.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_PREFIX_BITS = 22
MATCHES = "array<struct<item_id:string,item_start:int,doc_start:int,length:int>>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and all non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


class BenchmarkBlock:
    """Windows of a block of benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int):
        self.item_ids = sorted({i for i, _ in items})
        number = {item: k for k, item in enumerate(self.item_ids)}
        self.vocabulary: dict[bytes, int] = {}
        found: dict[int, dict[tuple, dict[int, int]]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            k = min(window, len(ids))
            for at in range(len(ids) - k + 1 if k else 0):
                found.setdefault(k, {}).setdefault(tuple(ids[at : at + k]), {}).setdefault(number[item], at)
        #: By window length: sorted windows, then the (item, place) pairs of each.
        self.windows = {}
        for k, windows in found.items():
            keys = suffix_keys(np.array(list(windows), np.int32).reshape(-1, k))
            order = np.argsort(keys)
            places = [list(p.items()) for p in windows.values()]
            first = np.cumsum([0, *(len(places[i]) for i in order)])
            pairs = np.array([p for i in order for p in places[i]], np.int64).reshape(-1, 2)
            start = np.zeros(1 << _PREFIX_BITS, bool)
            start[prefix_hash(np.array(list(windows), np.int32).reshape(-1, k).T)] = True
            self.windows[k] = (keys[order], first, pairs, start)


def suffix_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort and compare like the rows."""
    rows = np.ascontiguousarray(rows, ">i4")
    return rows.view(f"S{4 * rows.shape[1]}").ravel()


def prefix_hash(columns) -> np.ndarray:
    """A small hash of the first four words (or fewer) of suffixes given by column."""
    value = np.zeros(len(columns[0]), np.uint64)
    for column in columns[:4]:
        value = (value + column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return (value >> np.uint64(64 - _PREFIX_BITS)).astype(np.int64)


def search(texts: list[bytes | None], block: BenchmarkBlock) -> tuple[list[int], list[list[tuple]]]:
    """Per text: its number of words, and its maximal matches with benchmark items.

    A match is (item id, first word in the item, first word in the text,
    number of words). Where a window repeats inside an item, its first place
    there counts.
    """
    split = [words_of(t) for t in texts]
    counts = [len(w) for w in split]
    starts = np.cumsum([0, *(n + 1 for n in counts)])
    ids = np.zeros(starts[-1], np.int32)  # 0: not a benchmark word, or a text's end
    for at, words in zip(starts, split):
        ids[at : at + len(words)] = np.fromiter(map(block.vocabulary.get, words, repeat(0)), np.int32, len(words))
    unknown = np.concatenate([[0], np.cumsum(ids == 0)])
    matches: list[list[tuple]] = [[] for _ in texts]
    for k, (keys, first, pairs, begins) in block.windows.items():
        if len(ids) < k:
            continue
        # Suffixes that begin no benchmark window cannot match and stay out of the array.
        at = np.flatnonzero(unknown[k:] == unknown[: len(ids) - k + 1])
        at = at[begins[prefix_hash([ids[at + j] for j in range(min(k, 4))])]]
        if not len(at):
            continue
        suffixes = suffix_keys(np.lib.stride_tricks.sliding_window_view(ids, k)[at])
        order = np.argsort(suffixes, kind="stable")
        suffixes, at = suffixes[order], at[order]
        lo, hi = np.searchsorted(suffixes, keys, "left"), np.searchsorted(suffixes, keys, "right")
        window = np.repeat(np.arange(len(keys)), hi - lo)
        if not len(window):
            continue
        place = at[np.arange(len(window)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + np.repeat(lo, hi - lo)]
        shared = first[window + 1] - first[window]
        pair = pairs[np.arange(shared.sum()) - np.repeat(np.cumsum(shared) - shared, shared) + np.repeat(first[window], shared)]
        place = np.repeat(place, shared)
        # Windows that follow each other in both texts belong to one match.
        by = np.lexsort((place, place - pair[:, 1], pair[:, 0]))
        place, item, offset = place[by], pair[by, 0], pair[by, 1]
        new = np.ones(len(place), bool)
        new[1:] = (item[1:] != item[:-1]) | (place[1:] != place[:-1] + 1) | (offset[1:] != offset[:-1] + 1)
        heads = np.flatnonzero(new)
        lengths = np.diff([*heads, len(place)]) + k - 1
        docs = np.searchsorted(starts, place[heads], "right") - 1
        for d, i, o, p, n in zip(docs, item[heads], offset[heads], place[heads] - starts[docs], lengths):
            matches[d].append((block.item_ids[i], int(o), int(p), int(n)))
    return counts, matches


def words_covered(matches: list[tuple]) -> int:
    """Distinct document words inside any match."""
    total = end = 0
    for start, length in sorted((m[2], m[3]) for m in matches):
        total += max(0, start + length - max(start, end))
        end = max(end, start + length)
    return total


def blocks(benchmark: DataFrame, window: int, block_bytes: int) -> list[BenchmarkBlock]:
    """The benchmark in blocks that each fit the driver and every task."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // block_bytes + 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(count))
    return [BenchmarkBlock([tuple(r) for r in items.where(part == b).collect()], window) for b in range(count)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES, keep: list[str] | None = None) -> DataFrame:
    """Every document with the benchmark passages that it contains.

    Adds ``n_words``, ``n_hit`` (words inside any passage of ``window``
    benchmark words, or inside a whole shorter item) and ``matches``, the
    longest verbatim matches with their places in item and document, counted
    in words. Null and empty texts have no words and no matches; repeated
    rows are each searched; an item without id goes by the empty string, and
    an empty benchmark matches nothing. Result columns replace columns of the
    same name; ``keep`` limits the document columns that are returned.
    """
    columns = [c for c in (keep or docs.columns) if c not in ("n_words", "n_hit", "matches")]
    results = [field("n_words", "long"), field("n_hit", "long"), field("matches", MATCHES)]
    found = docs
    for number, block in enumerate(blocks(benchmark, window, block_bytes)):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        found = _search_block(found, columns, results, shared, earlier=number > 0)
    return found.select(*(f"`{c}`" for c in columns), "n_words", "n_hit", "matches")


def _search_block(docs: DataFrame, columns: list[str], results: list, shared, earlier: bool) -> DataFrame:
    carried = list(dict.fromkeys([*columns, "text"]))

    def start():
        def work(texts: list) -> tuple:
            counts, matches = search(texts, shared.value)
            return counts, [words_covered(m) for m in matches], matches

        return work

    if not earlier:
        return map_texts(docs, carried, results, start)
    before = docs.select(*(f"`{c}`" for c in carried), F.col("matches").alias("_before"))
    after = map_texts(before, [*carried, "_before"], results, start)
    merged = after.withColumn("matches", F.concat("_before", "matches")).drop("_before")
    return merged.withColumn("n_hit", covered("matches"))


def covered(matches: str):
    """Words inside any of an array of matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_start.cast("long").alias("a"), (m.doc_start + m.length).cast("long").alias("b"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        spans,
        zero,
        lambda s, m: F.struct((s.n + F.greatest(F.lit(0).cast("long"), m.b - F.greatest(m.a, s.end))).alias("n"), F.greatest(s.end, m.b).alias("end")),
        lambda s: s.n,
    )


def remove_leaked(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents, unchanged, that contain no benchmark passage.

    Null and empty texts contain none and stay; repeated rows stay or go together.
    """
    left = docs
    for block in blocks(benchmark, window, BLOCK_BYTES):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        left = where_text(left, lambda shared=shared: lambda texts: [not found for found in search(texts, shared.value)[1]])
    return left
