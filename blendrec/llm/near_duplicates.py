"""Documents whose sets of word shingles overlap by at least a given share.

A set's sketch has a number of words; each is the exclusive or of the hashes
that fall to it, so one differing shingle changes one word at most. The number
of differing words is thus never above the symmetric difference, and two
similar sets must agree in some of them. Sets of a similar size get sketches
of the same length and meet on equal words; every such pair is verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendrec.llm import windows
from blendrec.llm.components import components
from blendrec.llm.texts import field, id_key, map_texts, slices, staged, text_key

SHINGLE_WORDS = 4
#: Least share of common shingles, in percent.
PERCENT = 85
#: Each size band reaches up to this many times its least size.
_BAND = 1.5
#: Sketch words for each shingle that similar sets of a band may differ in.
_SPREAD = 1.25
#: Sketch words of fewer shingles say little about the text and are not looked up.
_LEAST_IN_WORD = 2
#: So many texts, at most, are compared one by one with all others that share a sketch word.
_STRAYS = 32
#: Texts of a crowd are compared in blocks of about this many.
_BLOCK = 512
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_sets(texts: list[bytes | None], k: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; of all its words where there are fewer than ``k``."""
    joined = b" ".join(t or b"" for t in texts).translate(_LOWER)
    starts, ends = windows.word_spans(joined)
    words = windows.Hasher(windows.Hasher(windows.BYTE_VALUES[np.frombuffer(joined, np.uint8)]).spans(starts, ends))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t or b"") + 1 for t in texts)]))
    every = words.every(k)
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        own = every[lo : hi - k + 1] if hi - lo >= k else words.spans(np.array([lo]), np.array([hi])) if hi > lo else every[:0]
        out.append(np.unique(own))
    return out


def set_hash(own: np.ndarray) -> int:
    """One hash for a whole set, as a signed number."""
    return int(windows.mixed(np.array([own.sum() + np.uint64(len(own))]))[0].view(np.int64))


def most_different(size: int, percent: int = PERCENT) -> int:
    """The largest symmetric difference of a set of ``size`` and one that is similar enough."""
    return max(size * 100 // percent - size, size - -(-size * percent // 100))


def sketch_keys(own: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, int]:
    """Keys on which similar sets meet, and how many of them can be left out without losing any.

    A set whose sketch has too few telling words, so that a similar set might
    agree in none, also gives its first shingles in order of hash. Two such
    sets have one of those in common.
    """
    size = len(own)
    if most_different(size, percent) == 0:
        return own[:0], 0  # only equal sets are similar
    keys, spare = [], size
    band = int(math.log(size) / math.log(_BAND))
    largest = size * 100 // percent
    for b in {band, int(math.log(largest) / math.log(_BAND))}:
        length = int(most_different(math.ceil(_BAND ** (b + 1)), percent) * _SPREAD) + 2
        word = (own >> np.uint64(20)) % np.uint64(length)
        counts = np.bincount(word.astype(np.int64), minlength=length)
        order = np.argsort(word, kind="stable")
        filled = np.flatnonzero(counts)
        sketch = np.bitwise_xor.reduceat(own[order], (np.cumsum(counts) - counts)[filled])
        telling = counts[filled] >= _LEAST_IN_WORD
        spare = min(spare, int(telling.sum()) - most_different(size, percent) - 1)
        keys.append(windows.mixed(sketch[telling] + np.uint64(b + 1) * filled[telling].astype(np.uint64)))
    if spare < 0:
        keys.append(windows.mixed(own[: size - -(-size * percent // 100) + 1]))
    return np.concatenate(keys), spare


def document_sets(docs: DataFrame, k: int) -> DataFrame:
    """(doc_id, hash, n_shingles, node): hashes of the text and of its set; node is null for an empty one."""

    def start():
        def work(texts: list) -> tuple:
            sets = shingle_sets(texts, k)
            return [len(s) for s in sets], [set_hash(s) if len(s) else None for s in sets]

        return work

    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("hash"))
    return map_texts(rows, ["doc_id", "hash"], [field("n_shingles", "long"), field("node", "long")], start)


def key_rows(docs: DataFrame, percent: int, k: int) -> DataFrame:
    """(key, node, more): a set's keys. Sets of one Arrow batch that share a key come as one row."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {}
            for lo, hi in slices(batch.column(0)):
                for own in shingle_sets(batch.column(0).slice(lo, hi - lo).to_pylist(), k):
                    if (node := set_hash(own) if len(own) else None) not in sets:
                        sets[node] = sketch_keys(own, percent)[0]
            if not sets:
                continue
            keys = np.concatenate(list(sets.values()))
            nodes = np.repeat(np.array([n or 0 for n in sets], np.int64), [len(x) for x in sets.values()])
            order = np.argsort(keys, kind="stable")
            keys, nodes = keys[order], nodes[order]
            heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
            further = np.diff([*heads, len(keys)]) - 1 if len(heads) else heads
            rest = np.ones(len(keys), bool)
            rest[heads] = False
            offsets = pa.array(np.concatenate([[0], np.cumsum(further)]).astype(np.int32), mask=np.concatenate([further == 0, [False]]))
            yield pa.RecordBatch.from_arrays([pa.array(keys[heads].view(np.int64)), pa.array(nodes[heads]), pa.ListArray.from_arrays(offsets, pa.array(nodes[rest]))], ["key", "node", "more"])

    return docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(find, "key long, node long, more array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int, k: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar; ``texts`` has a text for each node.

    Each a meets its partners in lots, so that one with very many of them is
    spread over tasks, and only its own set is held in memory.
    """
    lots = pairs.groupBy("a").agg(F.ceil(F.count("*") / 256).cast("int").alias("lots"))
    spread = pairs.join(lots, "a").select("a", F.pmod(F.hash("b"), "lots").alias("lot"), "b")
    first = lots.select("a", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"), F.col("a").alias("b"))
    rows = spread.unionAll(first).join(texts, F.col("b") == F.col("node")).select("a", "lot", "b", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            linked = []
            for lo, hi in slices(batch.column(3)):
                part = batch.slice(lo, hi - lo)
                for a, b, other in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), shingle_sets(part.column(3).to_pylist(), k), strict=True):
                    if a == b:
                        centre, own = a, other
                    elif a == centre:
                        at = np.minimum(np.searchsorted(own, other), len(own) - 1)
                        common = int((own[at] == other).sum())
                        if 100 * common >= percent * (len(own) + len(other) - common):
                            linked.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*linked) if linked else ((), ()))], ["a", "b"])

    ordered = rows.repartition("a", "lot").sortWithinPartitions("a", "lot", F.col("a") != F.col("b"))
    return ordered.mapInArrow(compare, "a long, b long")


def texts_of(nodes: DataFrame, sets: DataFrame, docs: DataFrame, percent: int, k: int) -> DataFrame:
    """(node, text, spare): one document's text for each node, and how many keys its set can do without."""
    owners = sets.join(nodes, "node").groupBy("node").agg(F.min(id_key(F.col("doc_id"))).alias("id"))
    wanted = docs.select(id_key(F.col("doc_id")).alias("id"), "text").join(owners, "id")

    def start():
        def work(texts: list) -> tuple:
            sets = shingle_sets(texts, k)
            return [set_hash(s) if len(s) else None for s in sets], [sketch_keys(s, percent)[1] if len(s) else 0 for s in sets]

        return work

    # An id may stand for several texts: take the one that has the set.
    own = map_texts(wanted, ["node", "text"], [field("_own", "long"), field("spare", "int")], start)
    return staged(own.where("_own = node").select("node", F.col("text").cast("binary").alias("text"), "spare").dropDuplicates(["node"]), "texts")


def joined_in_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Compare all sets of a block with each other; returns for each the first one that links lead to."""
    sizes = np.array([len(x) for x in sets])
    found, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, [at, at + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[lo:hi], column[lo:hi] - at] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label[None, :], len(sets)).min(axis=1)
        if (least == label).all():
            return label
        label = least[least]


def crowd_links(members: DataFrame, texts: DataFrame, percent: int, k: int) -> DataFrame:
    """Links (a, b) that join the similar sets of crowds, whose members have most keys in common with many others.

    Such texts can only be told apart by comparing all of them. Each pair of
    blocks of a crowd is one group of bounded size.
    """
    stars = members.withColumn("a", F.min("node").over(Window.partitionBy("key"))).select("a", F.col("node").alias("b"))
    crowds = staged(components(stars), "crowds")
    blocks = crowds.groupBy("root").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.hash("node"), F.col("blocks"))
    placed = crowds.join(blocks, "root").select("node", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    rows = placed.select("node", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).join(texts.select("node", "text"), "node")

    def compare(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        label = joined_in_block(shingle_sets(group.column("text").to_pylist(), k), percent)
        apart = label != np.arange(len(label))
        return pa.table({"a": nodes[label[apart]], "b": nodes[apart]})

    return rows.groupBy("root", "i", "j").applyInArrow(compare, "a long, b long")


def linked_sets(docs: DataFrame, sets: DataFrame, percent: int, k: int) -> DataFrame:
    """(node, root) for all sets that have a similar, different set.

    All sets that share a key are compared with the least of them. Where this
    doesn't join them all, the strays are compared with every other one. A key
    with many strays, such as a passage that many texts quote, is left out for
    all sets that have keys to spare: they meet their like on another one. The
    rest are crowds of texts that are almost similar, compared in blocks.
    """
    same = Window.partitionBy("key")
    rows = key_rows(docs, percent, k).repartition("key").withColumn("low", F.min("node").over(same)).withColumn("high", F.max("node").over(same))
    shared = rows.where("low <> high or more is not null")
    members = staged(shared.select("key", F.explode(F.concat(F.array("node"), F.coalesce("more", F.array().cast("array<long>")))).alias("node")).distinct(), "members")
    texts = texts_of(members.select("node").distinct(), sets, docs, percent, k)
    stars = members.withColumn("a", F.min("node").over(same)).where("node <> a").select("a", F.col("node").alias("b"))
    roots = staged(components(similar_pairs(staged(stars.distinct(), "pairs"), texts, percent, k)), "roots")

    rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    centred = rooted.withColumn("centre", F.min(F.struct("node", "root")).over(same)).withColumn("stray", F.col("root") != F.col("centre.root"))
    counted = centred.withColumn("strays", F.sum(F.col("stray").cast("int")).over(same)).where("strays > 0")
    apart = staged(counted.select("key", "node", "root", "stray", "strays"), "apart")
    few, many = apart.where(F.col("strays") <= _STRAYS), apart.where(F.col("strays") > _STRAYS)
    others = few.select("key", F.col("node").alias("b"), F.col("root").alias("other"))
    pairs = few.where("stray").join(others, "key").where("root <> other").select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"))
    left_out = many.groupBy("node").agg(F.count("*").alias("keys")).join(texts.select("node", "spare"), "node").where("keys > spare")
    crowded = staged(many.join(left_out.select("node"), "node", "left_semi").select("key", "node"), "crowded")
    found = similar_pairs(staged(pairs.distinct(), "pairs"), texts, percent, k).unionAll(crowd_links(crowded, texts, percent, k))
    return staged(components(roots.select(F.col("root").alias("a"), F.col("node").alias("b")).unionAll(found)), "roots")


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, k: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles and component_id, the least doc_id that links lead to, for every document.

    Two documents are linked when they share at least ``percent`` percent of
    their shingles of ``k`` words. Null and empty texts have none and are linked with
    nothing. Repeated rows are linked like any equal texts; a null id is
    never a component's id unless it stands alone; other columns are not used.
    """
    sets = staged(document_sets(docs, k), "document-sets")
    roots = linked_sets(docs, sets, percent, k)
    grouped = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def remove_near_duplicates(docs: DataFrame, percent: int = PERCENT, k: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near duplicates: the one with the least doc_id.

    Documents without words all stay. Of rows equal in id and text one stays.
    """
    sets = staged(document_sets(docs, k), "document-sets")
    grouped = sets.where("node is not null").join(linked_sets(docs, sets, percent, k), "node", "left")
    keyed = grouped.select(F.coalesce("root", "node").alias("root"), F.struct(id_key(F.col("doc_id")).alias("_id"), F.col("hash").alias("_hash")).alias("key"))
    least = keyed.groupBy("root").agg(F.min("key").alias("least"))
    gone = keyed.join(least, "root").where("key <> least").select("key.*").distinct()
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("_row"), id_key(docs["doc_id"]).alias("_id"), text_key(docs["text"]).alias("_hash"))
    copy = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_id"))
    left = rows.join(gone, ["_id", "_hash"], "left_anti").withColumn("_copy", copy)
    wordless = F.coalesce(F.col("_row.text"), F.lit("")).rlike("^[ \\t-\\r]*$")
    return left.where((F.col("_copy") == 1) | wordless).select("_row.*")
