"""Token ids of whole texts, computed once per different word.

A vocabulary that splits at white space gives a word the same ids wherever it
stands. Each worker therefore encodes a word when it first meets it and looks
it up afterwards; the ids equal those of encoding the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from dermatrix.llm import words

SLICE_BYTES = 1 << 19
MAX_WORDS = 2_000_000  # known words at which a worker starts afresh, to bound its memory
WORD_END = "</w>"
_LETTERS = re.compile("[a-zA-ZÀ-ÖØ-öø-ÿ]+")

_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[b for b in range(128) if chr(b).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start : start + length] of every span, one after another."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for their own code, the other bytes for
    the characters from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a lower-casing byte-level BPE file that marks word ends and splits at white space.

    Words of Latin letters go through a faster encoder made from the same
    vocabulary, in which a space after the word plays the part of the end mark.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        symbols, ranks = _byte_symbols(), {}
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            stem = token.removesuffix(WORD_END)
            if all(c in symbols for c in stem):
                self.is_end[rank] = stem != token
                ranks.setdefault(bytes(symbols[c] for c in stem) + b" " * (stem != token), rank)
        self.letters = tiktoken.Encoding("letters", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        plain = np.array([_LETTERS.fullmatch(t) is not None for t in texts], dtype=bool)
        joined = "".join([t.lower() + " " for t, p in zip(texts, plain) if p])
        ids = self.letters.encode_to_numpy(joined).astype(np.uint32)
        rest = self.tokenizer.encode_batch_fast([t for t, p in zip(texts, plain) if not p], add_special_tokens=False)
        rest = [np.array(e.ids, dtype=np.uint32) for e in rest]
        lengths = np.append(np.diff(np.flatnonzero(self.is_end[ids]), prepend=-1), [len(r) for r in rest]).astype(np.int64)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, ids, *rest])
        keys = np.concatenate([self.keys, keys[plain], keys[~plain]])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.starts = np.append(self.starts, starts)[order]
        self.lengths = np.append(self.lengths, lengths)[order]

    def encode_column(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text reads as empty."""
        for _, _, data, offsets in words.text_slices(column, SLICE_BYTES):
            if b"<|" not in data.tobytes():  # special tokens are found before the text is lower-cased
                data = _LOWER[data]
            starts, ends = words.spans(data, offsets)
            # "word," gives the ids of "word" and ","; so fewer different words are met
            stop = ((data[ends - 1] == ord(".")) | (data[ends - 1] == ord(","))) & (ends - starts > 1)
            stop[stop] = _ALNUM[data[ends[stop] - 2]]
            starts, ends = np.sort(np.append(starts, ends[stop] - 1)), np.sort(np.append(ends, ends[stop] - 1))
            keys, first, place = np.unique(words.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            if len(self.keys) > MAX_WORDS:
                self._forget()
            at = np.searchsorted(self.keys, keys)
            new = at == len(self.keys)
            new[~new] = self.keys[at[~new]] != keys[~new]
            if new.any():
                self._learn(keys[new], [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[first[new]], ends[first[new]])])
                at = np.searchsorted(self.keys, keys)
            used = at[place]
            lengths = self.lengths[used]
            ids = _gather(self.ids, self.starts[used], lengths)
            bounds = np.append(0, np.cumsum(lengths))[np.searchsorted(starts, offsets)]
            for k in range(len(offsets) - 1):
                yield ids[bounds[k] : bounds[k + 1]]


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for as long as the worker lives."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
