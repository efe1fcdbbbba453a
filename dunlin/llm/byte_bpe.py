"""Byte-level BPE encoding of texts.

A vocabulary is the JSON file of a byte-level BPE tokenizer.  The ids are those
the ``tokenizers`` library gives for the file; the merges run in ``tiktoken``,
which needs a quarter of the time for the same ids.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import tiktoken

#: How a text is cut before merging; merges never cross these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space too long for the pattern, which would try each of its ends in turn and run out of memory.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    alphabet = {chr(b): b for b in printable}
    others = (b for b in range(256) if b not in set(printable))
    return alphabet | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Token ids of texts under one byte-level BPE vocabulary file."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as handle:
            spec = json.load(handle)
        if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError(f"{vocabulary_file} is not a plain byte-level BPE vocabulary")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=special)
        self._one_piece = tiktoken.Encoding("one-piece", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._special = tuple(special)
        self.token_bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.token_bytes[i] = len(token)

    def ids(self, text: str) -> np.ndarray:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; the vocabulary's special strings are tokens."""
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The pattern takes white space whole, but for a last character before a word.
            end = run.end() - (run.end() < len(text) and not text.startswith(self._special, run.end()))
            parts += [self._ordinary(text[at: run.start()]), self._one_piece.encode_ordinary(text[run.start(): end])]
            at = end
        parts.append(self._ordinary(text[at:]))
        return np.concatenate([np.array(p, "<u4") for p in parts])

    def _ordinary(self, text: str) -> list[int]:
        if any(s in text for s in self._special):
            return self._encoding.encode(text, allowed_special="all")
        return self._encoding.encode_ordinary(text)


@functools.lru_cache(maxsize=2)
def byte_bpe(vocabulary_file: str) -> ByteBpe:
    """The encoder of a vocabulary file, loaded once per process.

    A relative name is looked up in the folder that the environment variable
    TOKENIZER_DIR names in this process.
    """
    return ByteBpe(os.path.join(os.environ.get("TOKENIZER_DIR", ""), vocabulary_file))
