"""Token ids of texts, by public tokenizers, with each distinct word encoded once."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

#: Words that one cache of a worker holds; rarer ones are encoded each time.
CACHE_ENTRIES = 500_000

#: How byte-level tokenizers without a pattern of their own split a text.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A space before a word starts a token, so texts can be cut there.
_WORD_START = re.compile(r" (?=\S)")


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file, to be sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: its own if it is printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Cache(dict):
    """Values made by ``make`` when first asked for, up to ``CACHE_ENTRIES``."""

    def __init__(self, make) -> None:
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(self) < CACHE_ENTRIES:
            self[key] = value
        return value


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Splitting tokenizers never join a space-separated word with the one before
    it, so the ids of a text are those of its words, each with the space before
    it, one after another.  Only the model and the normalizer see new words,
    which saves the bookkeeping of positions in the text.  Texts that hold the
    string of an added token, such as ``<|endoftext|>``, go to the tokenizer
    whole, which gives that token's id.  ``definition`` is the content of a
    ``tokenizers`` file whose model works on bytes.
    """

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        normalizer, model, letters = tokenizer.normalizer, tokenizer.model, _byte_letters()
        read = json.loads(definition)
        steps = read["pre_tokenizer"]
        own = [s["pattern"]["Regex"] for s in steps.get("pretokenizers", []) if s["type"] == "Split"]
        split = regex.compile(own[0] if own else BYTE_LEVEL_PATTERN).findall

        def ids(part: str) -> bytes:
            found = model.tokenize(part.encode().decode("latin-1").translate(letters))
            return np.array([t.id for t in found], "<u4").tobytes()

        parts = _Cache(ids)

        def word(text: str) -> bytes:
            return b"".join([parts[p] for p in split(normalizer.normalize_str(text) if normalizer else text)])

        self.vocabulary = tokenizer.get_vocab_size()
        self.added = [t["content"] for t in read.get("added_tokens", [])]
        self.whole = tokenizer.encode
        self.first = word
        self.later = _Cache(lambda w: word(" " + w))

    def encode(self, text: str, end_id: int, plain: bool = False) -> bytes:
        """Ids of the text, followed by ``end_id``.

        With ``plain``, strings of added tokens are ordinary text, so that a
        document cannot pose as several.
        """
        end = end_id.to_bytes(4, "little")
        if not plain and any(t in text for t in self.added):
            return np.array(self.whole(text, add_special_tokens=False).ids, "<u4").tobytes() + end
        first, *later = _WORD_START.split(text)
        return self.first(first) + b"".join(map(self.later.__getitem__, later)) + end


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """The worker's encoder, kept from one task to the next with the words it knows."""
    return TextEncoder(definition)


def in_parts(sizes: list[int], limit: int = 4_000_000):
    """Slices of a batch whose sizes add up to about ``limit``."""
    start = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= limit:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))
