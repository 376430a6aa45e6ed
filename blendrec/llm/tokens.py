"""Whole texts to token ids with a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
import re

import numpy as np

VOCABULARY = "byte_bpe_50k.json"
_PLAIN_WORD = re.compile(r" ?\S+")


def vocabulary_path() -> str:
    """The default vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, no special tokens added.

    A byte-level BPE never merges across a line end or the space in front of
    a word, so a text's ids are those of its words in turn. Each distinct
    word is encoded once and remembered; beyond ``max_words``, those learned
    last are forgotten after each call, as the common ones come early.
    Texts with other or repeated white space are encoded in one piece.
    """

    def __init__(self, path: str, max_words: int = 500_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.marks = {m: self._ids(m).tobytes() for m in ("\n", ".", ",")}
        self.line_end = int.from_bytes(self.marks["\n"], "little")
        self.words: dict[str, bytes] = {"\n": self.marks["\n"]}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, unseen: set[str]) -> None:
        """Encode new words, several hundred to a call with a line end after each."""
        ending = [w for w in unseen if w[-1:] in (".", ",") and w[-2:-1].isalpha()]
        todo = unseen.difference(ending).union(w[:-1] for w in ending).difference(self.words)
        todo = list(filter(_PLAIN_WORD.fullmatch, todo))
        for i in range(0, len(todo), 500):
            part = todo[i : i + 500]
            ids = self._ids("\n".join(part) + "\n")
            stops = (np.flatnonzero(ids == self.line_end) * 4).tolist()
            starts = [0, *(stop + 4 for stop in stops[:-1])]
            self.words.update(zip(part, map(ids.tobytes().__getitem__, map(slice, starts, stops)), strict=True))
        for w in ending:
            if w[:-1] in self.words:
                self.words[w] = self.words[w[:-1]] + self.marks[w[-1]]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Each text's ids as bytes; a null text has none."""
        whole = [(t or b"").decode() for t in texts]
        split = [t.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00") for t in whole]
        self._learn(set().union(*split).difference(self.words))
        out = []
        for text, words in zip(whole, split, strict=True):
            try:
                if "\x00" in text:
                    raise KeyError
                out.append(b"".join(map(self.words.__getitem__, words)))
            except KeyError:  # white space that the tokenizer may group
                out.append(self._ids(text).tobytes() if text else b"")
        while len(self.words) > self.max_words:
            self.words.popitem()
        return out


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a vocabulary file, shared by its tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
