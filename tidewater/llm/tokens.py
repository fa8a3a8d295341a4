"""Token ids of whole texts by the tokenizers library, each distinct word encoded once."""

from __future__ import annotations

import os
import re
from typing import Literal

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm.texts import NOT_SPACE, Chunk, byte_symbols, byte_table, ranges, spans_hashed, words

#: How a tokenizer treats white space: ``kept`` joins a space to the word behind it, ``dropped`` ignores it.
Spaces = Literal["kept", "dropped"]
#: Words remembered by a worker; beyond that it starts anew.
REMEMBERED = 3 << 20
#: Text that is encoded at a time.
ENCODED_BYTES = 1 << 20
_GRAPH = byte_table(range(0x21, 0x7F))
_LETTER = byte_table(range(0x41, 0x5B), range(0x61, 0x7B))
_SIGN = _GRAPH & ~_LETTER & ~byte_table(range(0x30, 0x3A))
_encoders: dict[tuple[int, str], Encoder] = {}


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer file's content, to send along with a job; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoder(text: str, spaces: Spaces) -> Encoder:
    """This worker's encoder for a tokenizer file's content."""
    key = hash(text), spaces
    if key not in _encoders:
        _encoders[key] = Encoder(text, spaces)
    return _encoders[key]


class Encoder:
    """Encodes chunks of documents.

    Texts are cut only where the tokenizer's own split always cuts, so the ids equal those of the
    whole text: between an ASCII letter and an ASCII sign, and at ASCII white space if it drops
    spaces, else before a space next to an ASCII letter, digit or sign. An added token written in a text, such as one for the end of a text, gets its own id.
    """

    def __init__(self, text: str, spaces: Spaces):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(text)
        added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added))) if added else None
        self.spaces = spaces
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def pieces(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte spans of the pieces, and each document's first piece."""
        filled = chunk.bounds[:-1][np.diff(chunk.bounds) > 0]
        signs = np.flatnonzero(_LETTER[chunk.data[:-1]] & _SIGN[chunk.data[1:]]) + 1
        if self.spaces == "dropped":
            found = words(chunk, NOT_SPACE)
            signs = np.setdiff1d(signs, filled)
            starts, ends = np.sort(np.append(found.starts, signs)), np.sort(np.append(found.ends, signs))
        else:
            graph = np.zeros(len(chunk.data) + 2, bool)
            graph[1:-1] = _GRAPH[chunk.data]
            spaces = np.flatnonzero((chunk.data == 0x20) & (graph[:-2] | graph[2:]))
            starts = np.unique(np.concatenate([spaces, signs, filled]))
            ends = np.append(starts[1:], len(chunk.data))[:len(starts)]
        starts, ends = self.with_added(chunk, starts, ends)
        return starts, ends, np.searchsorted(starts, chunk.bounds)

    def with_added(self, chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same pieces, but with each added token as a piece of its own."""
        text = chunk.data.tobytes()
        if not self.added or not self.added.search(text):
            return starts, ends
        found = np.array([m.span() for a, b in zip(chunk.bounds, chunk.bounds[1:]) for m in self.added.finditer(text, a, b)], np.int64).reshape(-1, 2)
        first, last = found.T
        inner = ranges(first + 1, last - first - 1)
        text_before = first[(first > 0) & (NOT_SPACE[chunk.data[first - 1]] | (self.spaces == "kept"))]
        text_behind = last[last < len(chunk.data)]
        text_behind = text_behind[NOT_SPACE[chunk.data[text_behind]] | (self.spaces == "kept")]
        return (np.unique(np.concatenate([np.setdiff1d(starts, inner), first, text_behind])),
                np.unique(np.concatenate([np.setdiff1d(ends, inner), last, text_before])))

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one document after the other, and each document's number of ids."""
        starts, ends, bounds = self.pieces(chunk)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(chunk.ids), np.int64)
        key, first, back = np.unique(spans_hashed(byte_symbols(chunk.data), starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, key)
        new = np.ones(len(key), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != key[inside]
        if new.any():
            self.learn(key[new], chunk.data.tobytes(), starts[first[new]], ends[first[new]])
            at = np.searchsorted(self.keys, key)
        piece = at[back]
        counts = self.counts[piece]
        total = np.append(0, np.cumsum(counts))
        return self.ids[ranges(self.starts[piece], counts)], np.diff(total[bounds])

    def learn(self, keys: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        found, counts = [self.ids], []
        texts = [data[a:b].decode() for a, b in zip(starts, ends)]
        for i in range(0, len(texts), 10_000):
            lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts[i:i + 10_000], add_special_tokens=False)]
            counts += map(len, lists)
            found.append(np.fromiter((x for ids in lists for x in ids), np.uint32))
        counts = np.array(counts, np.int64)
        at = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at, counts)
        self.keys, self.ids = np.insert(self.keys, at, keys), np.concatenate(found)
