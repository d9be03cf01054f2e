"""Token counts of whole corpora by a tokenizer that drops white space."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: Distinct words whose counts a task remembers.
REMEMBERED = 300_000
#: White space for every definition of it, so no token crosses it.
_BREAKS = str.maketrans(dict.fromkeys("\t\n\v\f\r", " "))


class CountingTable(NamedTuple):
    """Contents of a tokenizer file, and the words that are one token each."""

    tokenizer: str
    whole: frozenset[str]


def counting_table(path: str) -> CountingTable:
    """Prove for every string of the vocabulary in ``path`` whether it encodes to a single token when it stands alone.

    The merges may build another token first and never reach a string that the vocabulary holds, so each one is tried.
    """
    content = Path(path).read_text(encoding="utf-8")
    made = _tokenizer(content)
    if [piece.strip("Ġ▁ ") for piece, _ in made.pre_tokenizer.pre_tokenize_str("a b")] != [p for p, _ in made.pre_tokenizer.pre_tokenize_str("a b")]:
        raise ValueError(f"{path} keeps white space in its tokens; words can't be counted one by one")
    suffix = json.loads(content)["model"].get("end_of_word_suffix") or ""
    words = {token.removesuffix(suffix) for token in made.get_vocab(with_added_tokens=False) if token.endswith(suffix)}
    return CountingTable(content, frozenset(w for w in words if w and len(made.model.tokenize(w)) == 1))


def _tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    return tokenizers.Tokenizer.from_str(content)


class Counter:
    """Counts tokens word by word and remembers the counts of recent words."""

    def __init__(self, table: CountingTable) -> None:
        self._tokenizer = _tokenizer(table.tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._whole = table.whole
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._known = {"": 0}

    def __call__(self, text: str) -> int:
        words = text.translate(_BREAKS).split(" ")
        try:
            return sum(map(self._known.__getitem__, words))
        except KeyError:
            if len(self._known) > REMEMBERED:
                self._known = {"": 0}
            new = {w: self.count_word(w) for w in set(words).difference(self._known)}
            self._known.update(new)
            return sum(map(self._known.__getitem__, words))

    def count_word(self, word: str) -> int:
        """Tokens of a text without white space: its pieces that are known to be whole tokens count as one, the others are merged."""
        if self._special.search(word):
            return len(self._tokenizer.encode(word, add_special_tokens=False).ids)
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(self._tokenizer.normalizer.normalize_str(word))
        return sum(1 if piece in self._whole else len(self._tokenizer.model.tokenize(piece)) for piece, _ in pieces)


@functools.lru_cache(maxsize=1)
def _counter(table: CountingTable) -> Counter:
    return Counter(table)


def token_counter(table: CountingTable) -> Callable:
    """A column function: tokens of each text, without any that mark its beginning or end.

    Strings of special tokens inside a text count as the tokenizer file has it. A null or empty text has no tokens.
    """
    @F.pandas_udf(LongType())
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(table)
        return pd.Series([counter(t) if t else 0 for t in texts], dtype="int64")

    return count
