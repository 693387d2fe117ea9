"""Byte-level BPE encoding by a prefix-sharing trie, and decoding.

A BPE encoding has two properties that make prefixes reusable. The encoding of a prefix that
ends at a token border is the same tokens again, and a sequence of tokens is an encoding exactly
if every two neighbours are. So each prefix has one *last token*, and it follows from the last
tokens of shorter prefixes. The distinct new words of a batch go into a trie; one depth-first
walk sets the last token of every node, once for all words that share the prefix, and a word's
tokens are read backwards from its end. Finished words stay in a bounded cache of the worker.

Null texts count as empty. Empty texts give no tokens. Strings of special tokens inside a text
become these tokens, as in the ``tokenizers`` library by default.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, functions as F

from basketflow.llm.workers import read_bytes, worker_state

#: How byte-level vocabularies split a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space, as the pattern above understands it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A run of words without white space inside, split off as the pattern above would: far fewer matches.
RUN_PATTERN = f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Bytes that a worker's cached runs may take (by estimate), and characters handled between two looks at the cache.
CACHE_BYTES = 50_000_000
CHUNK_CHARS = 1_000_000
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b if b in shown else 256 + hidden.index(b)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder of one byte-level vocabulary (a ``tokenizers`` JSON file)."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        ids = self.ids
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        self.parts: dict[int, tuple[int, int, int]] = {}  # how a token is made: left, right, rank
        for r, (a, b) in enumerate(merges):
            self.parts.setdefault(ids[a + b], (ids[a], ids[b], r))
        letters = byte_letters()
        self.letter = dict(enumerate(letters))
        byte_of = {c: b for b, c in enumerate(letters)}
        size = 1 + max(*ids.values(), *self.special.values(), 0)
        self.bytes_of = [b""] * size
        for token, i in ids.items():
            self.bytes_of[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        sizes: dict[str, set[int]] = {}
        for token in ids:
            sizes.setdefault(token[-3:], set()).add(len(token))
        self.sizes = {end: tuple(sorted(n, reverse=True)) for end, n in sizes.items()}  # lengths of tokens by their last three letters
        self.length = {i: len(token) for token, i in ids.items()}
        self.words = regex.compile(WORD_PATTERN)
        self.runs = re.compile(RUN_PATTERN)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.edges: dict[tuple[int, int], tuple] = {}
        self.fits: dict[int, bool] = {}
        self.cache, self.cached = self.fresh_cache(), 0

    def fresh_cache(self) -> dict[str, tuple[int, ...]]:
        """Ids by run; special tokens never occur inside a run, so they can share the table."""
        return {token: (i,) for token, i in self.special.items()}

    def edge(self, token: int, side: int) -> tuple[tuple[int, int], ...]:
        """The tokens at one end (0 left, 1 right) of ``token`` while it is built: (token, rank of the merge that takes it)."""
        key = (token, side)
        if key not in self.edges:
            steps, taken = [], NEVER
            while True:
                steps.append((token, taken))
                if token not in self.parts:
                    break
                taken = self.parts[token][2]
                token = self.parts[token][side]
            self.edges[key] = tuple(reversed(steps))
        return self.edges[key]

    def neighbours(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens apart: no merge across their border comes before those inside."""
        a, b, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            (x, x_taken), (y, y_taken) = a[i], b[j]
            across = self.rank.get((x, y), NEVER)
            if across < x_taken and across <= y_taken:
                return False
            if x_taken == y_taken == NEVER:
                return True
            if x_taken <= y_taken:
                i += 1
            else:
                j += 1

    def encode_words(self, words: set[str]) -> dict[str, tuple[int, ...]]:
        """Token ids of distinct words, written in byte letters."""
        trie: dict = {}
        for word in words:
            node = trie
            for letter in word:
                below = node.get(letter)
                if below is None:
                    below = node[letter] = {}
                node = below
            node[""] = word  # marks the end of a word
        out: dict[str, tuple[int, ...]] = {}
        ids, sizes, length, fits = self.ids, self.sizes, self.length, self.fits
        last = [0] * (2 + max(map(len, words), default=0))  # last[d]: last token of the prefix of d letters on the path
        stack = [("", 0, trie)]
        while stack:
            prefix, depth, node = stack.pop()
            if depth:
                # A last token of three letters or more, if one fits; else of two; else one letter.
                for size in (*sizes.get(prefix[-3:], ()), 2, 1) if depth > 2 else (2, 1)[2 - depth:]:
                    token = ids.get(prefix[-size:]) if size <= depth else None
                    if token is None:
                        continue
                    if size == depth:
                        if self.whole(token):
                            break
                        continue
                    before = last[depth - size]
                    key = before << 32 | token
                    fit = fits.get(key)
                    if fit is None:
                        fit = fits[key] = self.neighbours(before, token)
                    if fit:
                        break
                last[depth] = token
            for letter, below in node.items():
                if letter:
                    stack.append((prefix + letter, depth + 1, below))
                else:
                    found, at = [], depth
                    while at:
                        found.append(last[at])
                        at -= length[last[at]]
                    out[below] = tuple(reversed(found))
        return out

    def whole(self, token: int) -> bool:
        """Whether merging builds the token from its bytes; vocabularies may hold tokens that no merge makes."""
        return self.length[token] == 1 or token in self.parts

    def fill(self, runs: set[str]) -> None:
        """Encode the runs that the cache lacks."""
        new = runs - self.cache.keys()
        if not new:
            return
        if self.cached > CACHE_BYTES:
            self.cache, self.cached = self.fresh_cache(), 0
            self.fits.clear()
            new = runs - self.cache.keys()
        letter = self.letter
        split = {run: [w.encode().decode("latin-1").translate(letter) for w in self.words.findall(run)] for run in new}
        ids = self.encode_words(set(chain.from_iterable(split.values())))
        for run, words in split.items():
            found = ids[words[0]] if len(words) == 1 else tuple(chain.from_iterable(map(ids.__getitem__, words)))
            self.cache[run] = found
            self.cached += 220 + 2 * len(run) + 8 * len(found)  # both objects and their place in the table

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        out: list[np.ndarray] = []
        collecting = gc.isenabled()
        gc.disable()  # the tables hold no cycles, and looking for some in them costs more than the encoding
        try:
            for group in by_size(texts):
                parts = [self.split(text) for text in group]
                self.fill(set().union(*parts))
                out += [np.fromiter(chain.from_iterable(map(self.cache.__getitem__, runs)), np.int32) for runs in parts]
        finally:
            if collecting:
                gc.enable()
        return out

    def split(self, text: str) -> list[str]:
        """The runs of a text, special tokens among them."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self.runs.findall(text)
        parts = self.special_pattern.split(text)
        return [*chain.from_iterable([part] if i % 2 else self.runs.findall(part) for i, part in enumerate(parts))]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode(errors="replace")


def by_size(texts: list[str], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of about ``chars`` characters together; a longer text stands alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def bpe_checked(text: Column, tokenizer_path: str) -> Column:
    """Struct of the token ``ids`` (array of int) of a text column and whether they ``decode`` to the text again.

    The decoded text is compared where it is made, so only ids leave the worker.
    """
    spec = read_bytes(tokenizer_path)

    @F.pandas_udf("ids array<int>, decodes boolean")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = worker_state("byte_bpe", spec, lambda: ByteBpe(spec))
        for batch in batches:
            ids, same = [], []
            for group in by_size(["" if t is None else t for t in batch]):
                found = bpe.encode(group)
                ids += found
                same += [bpe.decode(i) == t for i, t in zip(found, group)]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decodes": pd.Series(same, dtype=bool)})

    return convert(text)


def bpe_digests(text: Column, tokenizer_path: str) -> Column:
    """Struct of ``n_tokens`` and the SHA-256 of a text column's decimal ids, joined by commas, and of the text decoded from them.

    Ids and decoded texts are hashed where they are made, a few texts at a time, and never leave the worker.
    """
    spec = read_bytes(tokenizer_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = worker_state("byte_bpe", spec, lambda: ByteBpe(spec))
        for batch in batches:
            out = []
            for group in by_size(["" if t is None else t for t in batch]):
                for ids in bpe.encode(group):
                    written = ",".join(map(str, ids.tolist())).encode()
                    out.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return convert(text)


def bpe_encode(text: Column, tokenizer_path: str) -> Column:
    """Token ids (array of int) of a text column."""
    spec = read_bytes(tokenizer_path)

    @F.pandas_udf("array<int>")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = worker_state("byte_bpe", spec, lambda: ByteBpe(spec))
        for batch in batches:
            yield pd.Series(bpe.encode(["" if t is None else t for t in batch]), dtype=object)

    return convert(text)


def bpe_decode(ids: Column, tokenizer_path: str) -> Column:
    """The text of a column of token ids; null ids give an empty text."""
    spec = read_bytes(tokenizer_path)

    @F.pandas_udf("string")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = worker_state("byte_bpe", spec, lambda: ByteBpe(spec))
        for batch in batches:
            yield pd.Series(["" if i is None else bpe.decode(np.asarray(i)) for i in batch], dtype=object)

    return convert(ids)
