"""Tokenizing texts by their distinct pre-tokens, for tokenizers stored as a JSON file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "byte_bpe_50k.json"

#: A worker process remembers the pre-tokens it met last, up to twice this many.
REMEMBERED = 450_000
#: Characters of text split into pre-tokens at a time.
BLOCK_CHARS = 2_000_000

_BESIDE_SPACE = re.compile(r" \s|\s ")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_WORD_AND_SIGNS = re.compile(r"([^\W\d_]+)([^\w\s]*)")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text, by default that of TOKENIZER_FILE in the folder $TOKENIZER_DIR.

    The text travels to the workers with the function that uses it: a vocabulary has a
    fixed size, whatever the size of the corpus.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def _tokenizer(json_text: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(json_text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_tokens(text: str) -> list:
    """The text cut before each single space between other characters.

    No piece of a byte-level or word-level vocabulary crosses such a space, so the
    parts can be tokenized alone. A part stands for itself with the space before it;
    the first part, which has none, is a tuple.
    """
    parts: list = _SINGLE_SPACE.split(text) if _BESIDE_SPACE.search(text) else text.split(" ")
    parts[0] = (parts[0],)
    return parts


def _byte_signs() -> str:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


def _is_plain_byte_level(json_text: str) -> bool:
    """Whether a word of letters with a space before it goes to the vocabulary whole and as it is."""
    parts = json.loads(json_text)
    split = parts["pre_tokenizer"] or {}
    return (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and parts["normalizer"] is None
        and not any(t["content"].strip().isalpha() for t in parts["added_tokens"])
    )


#: How a byte-level vocabulary cuts a text before merging: English endings, letters, digits, other signs, white space.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def token_bytes(json_text: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    parts, byte_of = json.loads(json_text), {sign: bytes([byte]) for byte, sign in enumerate(_byte_signs())}
    added = {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
    entries = {i: b"".join(byte_of.get(c) or c.encode() for c in entry) for entry, i in parts["model"]["vocab"].items()} | added
    return [entries.get(i, b"") for i in range(max(entries) + 1)]


@lru_cache(maxsize=2)
def byte_encoding(json_text: str):
    """The same tokenizer in the `tiktoken` library, which takes a fifth of the time; None if it can't be the same.

    That needs a plain byte-level vocabulary in which ids follow the order of the merges.
    """
    import tiktoken

    parts = json.loads(json_text)
    model, added = parts["model"], parts["added_tokens"]
    if model["type"] != "BPE" or not _is_plain_byte_level(json_text) or parts["pre_tokenizer"].get("add_prefix_space"):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    flags = ("single_word", "lstrip", "rstrip")
    special = {t["content"]: t["id"] for t in added if t["special"]}
    if merged != sorted(merged) or len(special) < len(added) or any(t[f] for t in added for f in flags):
        return None
    ids = token_bytes(json_text)
    ranks = {ids[i]: i for i in model["vocab"].values() if i not in special.values()}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encoder(json_text: str, special: bool = True) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, as the `tokenizers` library gives them without added tokens.

    With `special`, special strings in the text become their own ids, else they are plain text.
    """
    from tokenizers import Tokenizer

    fast, slow = byte_encoding(json_text), Tokenizer.from_str(json_text)
    slow.encode_special_tokens = not special
    slow.no_truncation()
    slow.no_padding()
    allowed = "all" if special else set()

    def encode(text: str) -> np.ndarray:
        if fast:
            try:
                return fast.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
            except ValueError:  # a run of white space too long for its pattern
                pass
        return np.array(slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def text_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows in order, in batches with about `size` bytes in their column text at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // size, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
            yield batch.slice(start, end - start)


class Pieces:
    """What `value` makes of the ids of each pre-token, worked out once per distinct pre-token.

    Values of neighbouring parts must add up to the value of both.
    """

    def __init__(self, json_text: str, value: Callable[[list[int]], int | bytes]):
        self.tokenizer, self.value, self.known = _tokenizer(json_text), value, {}
        self.before: dict = {}  # what was known when the table was last full
        self.pieces_of = self.tokenizer.model.tokenize
        self.plain, self.signs = _is_plain_byte_level(json_text), _byte_signs()

    def _word(self, word: str) -> int | bytes:
        """The value of a space and a word of letters, straight from the vocabulary, which takes half the time."""
        if word not in self.known:
            signs = f"{self.signs[32]}{word}" if word.isascii() else f" {word}".encode().decode("latin-1").translate(self.signs)
            self.known[word] = self.value([piece.id for piece in self.pieces_of(signs)])
        return self.known[word]

    def _signs(self, signs: str) -> int | bytes:
        """The value of the signs behind a word."""
        if (signs,) not in self.known:
            self.known[signs,] = self.value(self.tokenizer.encode(signs, add_special_tokens=False).ids)
        return self.known[signs,]

    def learn(self, texts: list[list]) -> dict:
        """The values of all pre-tokens of these texts."""
        distinct = set().union(*texts)
        if len(self.known) > REMEMBERED:
            self.before, self.known = self.known, {}
        rest = []
        for p in distinct:
            if p in self.known:
                continue
            if p in self.before:
                self.known[p] = self.before[p]
                continue
            word = _WORD_AND_SIGNS.fullmatch(p) if self.plain and isinstance(p, str) else None
            if not word or not word[1].isalpha():
                rest.append(p)
            elif word[2]:
                self.known[p] = self._word(word[1]) + self._signs(word[2])
            else:
                self._word(p)
        whole = [p[0] if isinstance(p, tuple) else f" {p}" for p in rest]
        for p, found in zip(rest, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False), strict=True):
            self.known[p] = self.value(found.ids)
        return self.known


@lru_cache(maxsize=2)
def shared_pieces(json_text: str, value: Callable) -> Pieces:
    """One table of pieces per worker process, which later tasks go on using."""
    return Pieces(json_text, value)


def blocks(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in order, in lists of about BLOCK_CHARS characters; a missing text is empty."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block
