"""Token ids in Arrow files of equal-length sequences.

A file is an Arrow IPC file with two columns of fixed-size lists, ``ids`` and
``mask`` (false for padding at the file's end), so any sequence can be read
from a memory map without copying. Beside it, an index file has the place of
each document.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.fs
import pyarrow.ipc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendrec import session
from blendrec.llm import tokens
from blendrec.llm.texts import slices, staged

SEQUENCE = 1024
END_ID = 2
_BATCH_SEQUENCES = 1024
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
MANIFEST = "part int, file string, n_documents long, n_tokens long"


def file_schema(length: int, wide: bool) -> pa.Schema:
    """Ids take two bytes where the vocabulary allows it."""
    return pa.schema([("ids", pa.list_(pa.uint32() if wide else pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length))])


def sequence_batch(ids: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    """Ids as whole sequences; the last one is padded with id 0."""
    length = schema.field("ids").type.list_size
    mask = np.arange(-(-len(ids) // length) * length) < len(ids)
    values = np.zeros(len(mask), schema.field("ids").type.value_type.to_pandas_dtype())
    values[: len(ids)] = ids
    return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(v), length) for v in (values, mask)], schema=schema)


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, length: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Encode all texts and write them in ascending doc_id order; returns the manifest.

    Each range of ids becomes one file, named anew by each attempt at
    writing it: the returned table (part, file, n_documents, n_tokens) lists
    the files of the attempts that counted. A null id comes first; rows that
    share an id follow each other by text; null and empty texts are a single
    end id; no documents give an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = tokens.encoder(vocabulary), TaskContext.get().partitionId()
        schema = file_schema(length, encoder.tokenizer.get_vocab_size() > 1 << 16)
        files, path = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(path)
        name, end = f"part-{part:06d}-{uuid.uuid4().hex}", end_id.to_bytes(4, "little")
        documents = total = 0
        held = b""
        with files.open_output_stream(f"{path}/{name}.arrow") as out, files.open_output_stream(f"{path}/{name}.index") as places:
            with pa.ipc.new_file(out, schema) as sequences, pa.ipc.new_file(places, INDEX) as index:
                for batch in batches:
                    for lo, hi in slices(batch.column(1)):
                        encoded = [ids + end for ids in encoder.encode(batch.column(1).slice(lo, hi - lo).to_pylist())]
                        sizes = np.array([len(ids) // 4 for ids in encoded])
                        index.write_batch(pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(total + np.cumsum(sizes) - sizes), pa.array(sizes)], schema=INDEX))
                        documents, total = documents + len(sizes), total + int(sizes.sum())
                        held += b"".join(encoded)
                        step = 4 * length * _BATCH_SEQUENCES
                        for at in range(0, len(held) - step + 1, step):
                            sequences.write_batch(sequence_batch(np.frombuffer(held, "<u4", step // 4, at), schema))
                        held = held[len(held) // step * step :]
                if held:
                    sequences.write_batch(sequence_batch(np.frombuffer(held, "<u4"), schema))
        if documents:
            yield pa.RecordBatch.from_pylist([{"part": part, "file": f"{folder}/{name}", "n_documents": documents, "n_tokens": total}], pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    return staged(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def open_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """A reader that maps local files into memory instead of copying them."""
    files, local = pa.fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(local) if isinstance(files, pa.fs.LocalFileSystem) else files.open_input_file(local))


def read_sequence(reader: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, pa.Array]:
    """Sequence ``number`` of an open file: its ids, not copied, and its mask."""
    batch = reader.get_batch(number // _BATCH_SEQUENCES)
    row = number % _BATCH_SEQUENCES
    return batch.column(0)[row].values.to_numpy(), batch.column(1)[row].values


def document_digests(manifest: DataFrame) -> DataFrame:
    """Read the files back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sequences, index = open_file(f"{row['file']}.arrow"), open_file(f"{row['file']}.index")
                held, next_batch = b"", 0
                for i in range(index.num_record_batches):
                    places = index.get_batch(i)
                    sums = []
                    for n in places.column("n_tokens").to_pylist():
                        crc = 0
                        while n:
                            if not held:
                                ids = sequences.get_batch(next_batch).column(0).flatten().to_numpy()
                                held, next_batch = memoryview(ids.astype("<u4")).cast("B"), next_batch + 1
                            part = held[: 4 * n]
                            crc, held, n = zlib.crc32(part, crc), held[len(part) :], n - len(part) // 4
                        sums.append(crc)
                    start = pa.compute.add(places.column("start"), row["before"])
                    yield pa.RecordBatch.from_arrays([places.column("doc_id"), start, places.column("n_tokens"), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("part", "file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    n = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(n, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def output_folder(spark: SparkSession) -> str:
    """A new folder for token files in the cluster's shared folder."""
    return session.run_dir(spark, "tokens")
