"""Numbers of tokens in whole texts, without encoding most of them.

A byte-level vocabulary cuts a text into words first and then merges the bytes of each word into tokens. Many
words are tokens as a whole. Which ones is found once, before any text is read, by encoding every string of the
vocabulary alone. In the texts these count as one token each; only the other words are merged.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level vocabularies cut texts into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Merged words whose numbers of tokens a task remembers.
REMEMBERED_WORDS = 500_000


def whole_words(tokenizer: Tokenizer) -> list[str]:
    """Strings of the vocabulary that are encoded as one token when they stand alone."""
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    strings = sorted({s for s in tokenizer.decode_batch([[i] for i in ids]) if s})
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded) if len(e) == 1]


class Counter:
    """Counts a text's tokens as `tokenizer.encode` gives them, without begin or end tokens."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str], added: list[str]):
        self.tokenizer, self.whole = tokenizer, whole
        self.words = regex.compile(WORDS)
        self.added = regex.compile("|".join(map(regex.escape, added)) or r"(?!)")
        self.familiar: set[str] = set()
        self.known = dict.fromkeys(whole, 1)

    def _plain(self, text: str) -> bool:
        """Whether WORDS cuts the text as the vocabulary does. Added tokens are cut out before, and characters
        too new for one of the Unicode tables can belong to different classes."""
        new = set(text) - self.familiar
        self.familiar.update(c for c in new if unicodedata.category(c) != "Cn")
        return new <= self.familiar and not self.added.search(text)

    def __call__(self, text: str) -> int:
        if not self._plain(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        words = self.words.findall(text)
        rest = list(set(words).difference(self.known))
        if len(self.known) + len(rest) > len(self.whole) + REMEMBERED_WORDS:
            self.known = dict.fromkeys(self.whole, 1)
            rest = list(set(words).difference(self.known))
        merged = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.known.update(zip(rest, map(len, merged)))
        return sum(map(self.known.__getitem__, words))


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens in each whole text (null: 0) for a byte-level vocabulary in a `tokenizers` file.

    Strings of special tokens inside a text count as the library's `encode` reads them. No text is cut or filled
    up, and tokens that mark begin and end are not added. Equal texts are counted each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    splitter = settings["pre_tokenizer"] or {}
    by_bytes = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
    if settings["normalizer"] or not by_bytes or splitter["add_prefix_space"]:
        raise ValueError(f"not a byte-level vocabulary that reads texts as they are: {tokenizer_file}")
    settings |= {"truncation": None, "padding": None}
    definition, added = json.dumps(settings), [t["content"] for t in settings["added_tokens"]]
    whole = whole_words(Tokenizer.from_str(definition))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks run side by side already
        counter = Counter(Tokenizer.from_str(definition), whole, added)
        for texts in batches:
            yield pd.Series([counter(t or "") for t in texts], dtype="int64")

    return F.pandas_udf(count, "long")(text)
