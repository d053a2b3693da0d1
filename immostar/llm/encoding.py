"""A tokenizer that remembers the pieces it has encoded.

Text of a byte-level BPE can be cut wherever white space follows a visible
character without changing its tokens. Texts are cut there into pieces (white
space and the word after it); each distinct piece is encoded once by the
tokenizer library and looked up afterwards. Tokenizers that normalise text or
cut it by other rules encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

#: Where the tokenizer lies; variables are filled in by the process that opens it.
DEFAULT_TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"
BATCH_BYTES = 1 << 20
MEMORY_PIECES = 600_000

_PIECES = re.compile(r"\s*\S+|\s+")
_SAFE_CUT = re.compile(r"(?<=\S)\s")
# White space on whose class regular expression libraries differ.
_RARE_SPACES = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u2064\u3000\ufeff]")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = "!-&(-/:-@\\[-`{-~"  # ASCII punctuation without the apostrophe
# A word with what may stand around it; the tokenizer encodes the three parts apart.
_PLAIN = re.compile(f"(\n?)( ?[{_LETTERS}]+)([{_MARKS}]*)")

# Byte-level vocabularies write printable bytes as themselves and the others
# as the code points from 256 on, in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_NAMES = "".join(chr(b if b in _PRINTABLE else 256 + _OTHERS.index(b)) for b in range(256))


def safe_parts(text: str, size: int) -> Iterator[str]:
    """Cut a long text into parts of about ``size`` characters whose tokens,
    one part after the other, are those of the whole."""
    lo = 0
    while len(text) - lo > size:
        cut = _SAFE_CUT.search(text, lo + size)
        if cut is None:
            break
        yield text[lo : cut.start()]
        lo = cut.start()
    yield text[lo:]


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class _Memory(dict):
    """Values by piece; a piece that is asked for first is learned then."""

    def __init__(self, learn: Callable):
        self.learn = learn

    def __missing__(self, piece: str):
        value = self[piece] = self.learn(piece)
        return value


class Encoder:
    """Token ids (as little-endian 32-bit integers) or only their number, for
    whole texts, without added special tokens."""

    def __init__(self, path: str, lengths_only: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        with open(os.path.expandvars(path), encoding="utf-8") as f:
            source = f.read()
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lengths_only = lengths_only
        self.known = _Memory(self._learn)
        spec = json.loads(source)
        split = spec.get("pre_tokenizer") or {}
        self.cuttable = (
            spec.get("normalizer") is None
            and (split.get("type"), split.get("use_regex", True), split.get("add_prefix_space")) == ("ByteLevel", True, False)
            and spec["model"].get("type") == "BPE"
            and all(re.fullmatch(rf"(?![{_LETTERS}]*[{_MARKS}]*$)\S+", t["content"]) for t in spec.get("added_tokens", []))
        )

    def _encode(self, texts: list[str]) -> list:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [len(e) if self.lengths_only else _packed(e.ids) for e in found]

    def _learn(self, piece: str):
        plain = _PLAIN.fullmatch(piece)
        if plain is None:
            return self._encode([piece])[0]
        line, word, marks = plain.groups()
        if line or marks:
            known = self.known
            return known[line] + known[word] + known[marks]
        tokens = self.tokenizer.model.tokenize(charmap_decode(word.encode(), "strict", _BYTE_NAMES)[0])
        return len(tokens) if self.lengths_only else _packed([t.id for t in tokens])

    def __call__(self, texts: list[str]) -> list:
        """For each text its ids or their number. Texts are taken in batches
        of about equal bytes; long texts are cut at safe places."""
        out: list = [None] * len(texts)
        batch: list[tuple[int, str]] = []
        held = 0
        for i, text in enumerate(texts):
            if not self.cuttable or _RARE_SPACES.search(text):
                out[i] = self._encode([text])[0]
                continue
            for part in safe_parts(text, BATCH_BYTES):
                batch.append((i, part))
                held += len(part)
                if held >= BATCH_BYTES:
                    self._flush(batch, out)
                    batch, held = [], 0
        self._flush(batch, out)
        return out

    def _flush(self, batch: list[tuple[int, str]], out: list) -> None:
        look_up = self.known.__getitem__
        for i, part in batch:
            if len(self.known) > MEMORY_PIECES:
                self.known.clear()
            own = map(look_up, _PIECES.findall(part))
            value = sum(own) if self.lengths_only else b"".join(own)
            out[i] = value if out[i] is None else out[i] + value


@lru_cache(maxsize=4)
def encoder(path: str, lengths_only: bool) -> Encoder:
    """One encoder for each worker process: its memory serves later tasks."""
    return Encoder(path, lengths_only)
