"""Exact and fast use of byte-pair tokenizers given as ``tokenizers`` files.

Two kinds of file are read: byte-level vocabularies, and lower-casing ones
whose tokens mark word ends with ``</w>``.  Both are turned into a rank table
for ``tiktoken``, which encodes several times faster.  The ids are the same
if every token of the vocabulary, taken as a text, is encoded as itself: then
two neighbouring symbols whose join is a token are always a listed merge.
Texts that hold a special token, or characters on which the two libraries'
character classes may differ, are encoded by ``tokenizers``.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level vocabularies split a text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"

# Latin text only, and no control characters that count as white space in Python.
_UNSURE_WORDS = re.compile(r"[\x1c-\x1fƀ-\U0010ffff]")
_UNSURE_BYTES = re.compile(r"[^\x00-ɏͰ-ϿЀ-ӿ‐-‧ぁ-ゖァ-ヺ一-龥가-힣]")
# Whatever is not a run of letters, in the order in which the split finds it.
_NOT_LETTERS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_a-z\xaa\xb5\xba\xc0-ſ]|\d|(?:[^\w\s]|_)+")

_STOPS = frozenset(".,;:!?")
# Encoded words that a codec remembers before it starts anew, about 100 MB.
MOST_WORDS = 600_000


def default_file(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Seen(dict):
    """Results of ``compute`` by its argument."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


class Codec:
    """Encodes texts to ids and back, as ``tokenizers`` does without adding
    special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self.definition = definition
        parts = json.loads(definition)
        self.specials = [t["content"] for t in parts["added_tokens"]]
        self.size = 1 + max([*parts["model"]["vocab"].values(), *(t["id"] for t in parts["added_tokens"])])
        pre, vocab = parts["pre_tokenizer"] or {}, parts["model"]["vocab"]
        self.words = WORD_END == parts["model"].get("end_of_word_suffix")
        known = (pre.get("pretokenizers", [{}])[0].get("pattern") == {"Regex": WORD_SPLIT} if self.words
                 else pre == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
                 and parts["normalizer"] is None)
        self.seen = _Seen(self._encode_word)
        self.fast = None
        if known:
            byte = _byte_alphabet()
            ranks = {}
            for token, i in vocab.items():
                if token not in self.specials:
                    end = self.words and token.endswith(WORD_END)
                    body = token[:-len(WORD_END)] if end else token
                    # A space, which no word holds, marks the end of a word.
                    ranks[bytes(byte[c] for c in body) + b" " * end] = i
            self.fast = tiktoken.Encoding("own", pat_str=r"\S+ " if self.words else BYTE_LEVEL_SPLIT,
                                          mergeable_ranks=ranks, special_tokens={})

    @functools.cached_property
    def slow(self) -> Tokenizer:
        """The tokenizer itself, read only when a text needs it."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers."""
        if self.fast is None or ("<" in text and any(s in text for s in self.specials)):
            return self._encode_slowly(text)
        if self.words:
            if _UNSURE_WORDS.search(text):
                return self._encode_slowly(text)
            # No token reaches over white space, so each word is encoded once.
            if len(self.seen) > MOST_WORDS:
                self.seen.clear()
            return np.frombuffer(b"".join(map(self.seen.__getitem__, text.replace("\n", " ").split(" "))), np.uint32)
        if not text.isascii() and _UNSURE_BYTES.search(text):
            return self._encode_slowly(text)
        return self.fast.encode_to_numpy(text)

    def _encode_slowly(self, text: str) -> np.ndarray:
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)

    def _encode_word(self, word: str) -> bytes:
        word = word.lower()
        if not word.isalpha():
            if word[-1:] in _STOPS and len(word) > 1 and word[:-1].isalpha():
                return self.seen[word[:-1]] + self.seen[word[-1]]
            word = " ".join(_NOT_LETTERS.sub(r" \g<0> ", word).split())
        return self.fast.encode_to_numpy(word + " ").tobytes() if word else b""

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included."""
        if self.fast is None or self.words or (len(ids) and int(ids.max()) >= self.fast.n_vocab):
            return self.slow.decode(ids.tolist(), skip_special_tokens=False)
        return self.fast.decode(ids.tolist())


@functools.lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """One codec per definition and Python worker."""
    return Codec(definition)
