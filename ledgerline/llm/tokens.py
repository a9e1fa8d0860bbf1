"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

# How a text is split before merging: contractions, then runs of letters, of digits or of
# other signs with the space before them, then white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _byte_of_symbol() -> dict[str, int]:
    """The vocabulary file writes a visible Latin-1 byte as its own character, and the n-th
    of the others as the character 256 + n."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}


class BytePairTokenizer:
    """The ids that `tokenizers` gives for a byte-level BPE file, about four times as fast.

    `path` is a `tokenizers` JSON file whose ids follow the order of its merges. A special
    token's name inside a text is ordinary text. `dtype` holds an id in two bytes where the
    vocabulary allows it."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"] for t in spec.get("added_tokens", [])}
        byte = _byte_of_symbol()
        ranks = {bytes(byte[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("from-file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                      special_tokens={})
        self.dtype = np.dtype("<u2" if max(ranks.values()) < 1 << 16 else "<u4")
        self._path = path

    def encode(self, text: str) -> np.ndarray:
        try:
            ids = self._bpe.encode_ordinary(text)
        except BaseException as e:
            # A run of white space of some hundred thousand characters overflows its stack.
            if type(e).__name__ != "PanicException":
                raise
            ids = self._encode_slowly(text)
        return np.array(ids, self.dtype)

    def _encode_slowly(self, text: str) -> list[int]:
        from tokenizers import Tokenizer

        slow = Tokenizer.from_file(self._path)
        slow.encode_special_tokens = True
        return slow.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def tokenizer(path: str) -> BytePairTokenizer:
    """One tokenizer per process and file, kept between tasks."""
    return BytePairTokenizer(path)
