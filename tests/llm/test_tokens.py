import zlib

import numpy as np
import pyarrow as pa
import pytest

from blendrec.llm import packing, texts, token_files, tokens

from . import brute_force as bf

ODD = ["a  b", "a   b", " x", "x ", " ", "\n \n a", "a \n b\n  c", "it's, we're. <|endoftext|> x", "", "a\x00b c", "3,000. ..., ,.", "x.\ny, z", "\t q", "a b c", "a  b"]
ROWS = [*((i, t) for i, t in bf.sample_rows(3, 20)), *((2000 + i, t) for i, t in enumerate(ODD)), (3000, "long text " * 3000)]


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.vocabulary_path(), max_words=300)


def whole(encoder, text):
    return np.array(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")


def test_words_encode_like_whole_texts(encoder):
    texts = [t for _, t in ROWS]
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode([None if t is None else t.encode() for t in texts]), strict=True):
            assert ids == whole(encoder, text).tobytes(), text


def test_pieces_cover_documents_and_fill_sequences(spark, encoder):
    rows = packing.pack(bf.corpus(spark, ROWS).repartition(4), tokens.vocabulary_path(), capacity=256, with_ids=True).collect()
    for doc, text in ROWS:
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = np.append(whole(encoder, text), packing.END_ID).astype("<u4").tobytes()
        assert b"".join(bytes(r.ids) for r in own) == ids and {4 * r.doc_tokens for r in own} == {len(ids)}
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert 256 * len(sequences) - sum(sequences.values()) < 0.02 * 256 * len(sequences) + 256


@pytest.mark.parametrize("n", [1, 31, 33, 341, 1023, 1024, 5000])
def test_piece_lengths_add_up(n):
    lengths = packing.piece_lengths(n)
    assert sum(lengths) == n and all(1024 - 1024 // x * x < 32 for x in lengths)


def test_token_files_round_trip(spark, encoder, tmp_path):
    docs = bf.corpus(spark, [*ROWS, (None, "no id"), (5000, "twice"), (5000, "twice")])
    manifest = token_files.write_tokens(docs, f"file://{tmp_path}/tokens", tokens.vocabulary_path(), length=64)
    got = sorted(token_files.document_digests(manifest).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == [None, *sorted(i for i in ids if i is not None)]
    texts, at = dict(ROWS) | {None: "no id", 5000: "twice"}, 0
    for r in got:
        want = np.append(whole(encoder, texts[r.doc_id]), token_files.END_ID).astype("<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(want), zlib.crc32(want.tobytes()))
        at += r.n_tokens
    file = manifest.orderBy("part").first()
    reader = token_files.open_file(file.file + ".arrow")
    values, mask = token_files.read_sequence(reader, (file.n_tokens - 1) // 64)
    assert len(values) == len(mask) == 64 and sum(mask.to_pylist()) == (file.n_tokens - 1) % 64 + 1
    first, _ = token_files.read_sequence(reader, 0)
    assert not first.flags.owndata


def test_no_documents(spark, tmp_path):
    docs = bf.corpus(spark, ROWS).where("false")
    assert packing.pack(docs, tokens.vocabulary_path()).count() == 0
    assert token_files.document_digests(token_files.write_tokens(docs, str(tmp_path / "none"), tokens.vocabulary_path())).count() == 0


def test_workers_get_about_a_megabyte_of_text_at_once():
    made_up = pa.array([b"x" * 300_000] * 10 + [b"y" * 5_000_000, None, b""])
    parts = list(texts.slices(made_up))
    assert [lo for lo, _ in parts[1:]] == [hi for _, hi in parts[:-1]] and parts[-1][1] == len(made_up)
    assert all(hi - lo <= 3 for lo, hi in parts)
