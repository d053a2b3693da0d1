"""Token ids of whole text columns for tokenizers that drop white space.

Such a tokenizer treats every word alone, and splits off the punctuation behind
it. Each distinct piece is encoded once by the tokenizer library and remembered
under its 64-bit hash; the ids of a megabyte of text are then gathered with a
few array operations. Two of a million remembered pieces share a hash with a
chance below 1 in 10**7.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from immostar.llm.encoding import encoder
from immostar.llm.words import Block, word_blocks

MEMORY_PIECES = 1_000_000
MEMORY_IDS = 1 << 24

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[33:127] = True
_SIGN[48:58] = False
_SIGN &= ~_LETTER


def drops_space(spec: dict) -> bool:
    """Whether a tokenizer file splits text by a pattern that keeps only
    tokens without white space, so that words can be encoded one by one."""
    steps = spec.get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    pattern = (first.get("pattern") or {}).get("Regex", " ")
    added = spec.get("added_tokens", [])
    return (first.get("behavior"), first.get("invert")) == ("Removed", True) and not re.search(r"(?<!\[\^)\\s| ", pattern) and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in added)


def _pieces(block: Block) -> Block:
    """The words of a block, cut where ASCII punctuation follows a letter: no
    token reaches across. Letters are A-Z and those of UTF-8's lead byte C3,
    which are all but the signs for times and divided by."""
    data = block.data
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cuts = np.flatnonzero(letter[:-1] & _SIGN[data[1:]]) + 1
    starts, ends = np.concatenate([block.starts, cuts]), np.concatenate([block.ends, cuts])
    starts.sort(kind="stable")
    ends.sort(kind="stable")
    at = np.append(block.starts, len(data))[block.bounds] if len(block.starts) else block.bounds
    return Block(block.first, np.searchsorted(starts, at), starts, ends, data, block.lower)


class WordIds:
    """Ids of texts, without added special tokens. Null texts are empty."""

    def __init__(self, path: str):
        with open(os.path.expandvars(path), encoding="utf-8") as f:
            spec = json.load(f)
        self.by_word = drops_space(spec)
        self.folds = self.by_word and "Lowercase" in {n.get("type") for n in (spec.get("normalizer") or {}).get("normalizers", [])}
        self.added = [t["content"].encode() for t in spec.get("added_tokens", [])]
        self.library = encoder(path, False)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ids, self.starts, self.sizes = np.empty(1 << 16, np.uint32), np.empty(1 << 12, np.int64), np.empty(1 << 12, np.int64)
        self.held = 0

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        found = self.library.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = [e.ids for e in found]
        sizes = np.array(list(map(len, ids)), np.int64)
        at, n = len(self.places), int(sizes.sum())
        while self.held + n > len(self.ids):
            self.ids = np.concatenate([self.ids, self.ids])
        while at + len(words) > len(self.starts):
            self.starts, self.sizes = np.concatenate([self.starts, self.starts]), np.concatenate([self.sizes, self.sizes])
        self.ids[self.held : self.held + n] = np.fromiter((i for own in ids for i in own), np.uint32, n)
        self.starts[at : at + len(words)] = self.held + np.cumsum(sizes) - sizes
        self.sizes[at : at + len(words)] = sizes
        self.places.update(zip(hashes, range(at, at + len(words))))
        self.held += n

    def __call__(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For blocks of consecutive rows the number of the first row, all ids,
        and where each row's ids begin (and the last row's end)."""
        if not self.by_word:
            for lo in range(0, len(column), 500):
                found = [np.frombuffer(x, "<u4") for x in self.library([t or "" for t in column.slice(lo, 500).to_pylist()])]
                yield lo, np.concatenate(found), np.cumsum([0, *map(len, found)])
            return
        for block in word_blocks(column):
            text = block.data.tobytes()
            if not any(t in text for t in self.added):  # these are found before letters are folded or words cut
                block = _pieces(block)
                block.lower = self.folds
            distinct, first, of = np.unique(block.hashes(), return_index=True, return_inverse=True)
            if len(self.places) + len(distinct) > MEMORY_PIECES or self.held > MEMORY_IDS:
                self._forget()
            names = distinct.tolist()
            new = [i for i, h in enumerate(names) if h not in self.places]
            if new:
                data, at = block.data, first[new]
                words = [data[s:e].tobytes().decode() for s, e in zip(block.starts[at].tolist(), block.ends[at].tolist())]
                self._learn([names[i] for i in new], words)
            place = np.fromiter(map(self.places.__getitem__, names), np.int64, len(names))[of]
            sizes = self.sizes[place]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[place] - ends[:-1], sizes)]
            yield block.first, ids, ends[block.bounds]


@lru_cache(maxsize=4)
def word_ids(path: str) -> WordIds:
    """One encoder for each worker process: its memory serves later tasks."""
    return WordIds(path)
