"""Count the tokens of texts by merging byte pairs, without producing token ids.

A text splits into words; a word starts as its bytes, kept as a linked list. A heap hands out the
adjacent pair of lowest rank again and again; each merge shortens the word by one symbol. The
count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.llm.vocabulary import SPLIT_PATTERN, byte_letters, read_vocabulary, special_tokens
from tidyfeed.session import ship_package

WORDS_REMEMBERED = 1_000_000


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    Special strings inside a text count as one token each, as the vocabulary's library has it. A
    NULL or empty text has no bytes and no tokens. Repeated rows and NULL ids stay as they are;
    other columns are not read.
    """
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("bigint")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = word_merger(vocabulary.value)
        for batch in texts:
            yield batch.map(counter.count)

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col), F.octet_length(text).cast("bigint").alias("n_bytes"), tokens(text).alias("n_tokens")
    )


@lru_cache(maxsize=2)
def word_merger(vocabulary: str) -> WordMerger:
    """The counter of a vocabulary, kept by each Python worker between its tasks."""
    return WordMerger(json.loads(vocabulary))


class WordMerger:
    def __init__(self, spec: dict):
        self.ranks = {tuple(pair if isinstance(pair, list) else pair.split(" ")): i for i, pair in enumerate(spec["model"]["merges"])}
        self.letters = str.maketrans({chr(b): letter for b, letter in byte_letters().items()})
        self.words = regex.compile(SPLIT_PATTERN)
        special = sorted(special_tokens(spec), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, text: str) -> int:
        known, total = self.known, 0
        for word in self.words.findall(text):
            size = known.get(word)
            if size is None:
                if len(known) >= WORDS_REMEMBERED:
                    known.clear()
                size = self.merged_length(word)
                if len(word) < 64:
                    known[word] = size
            total += size
        return total

    def merged_length(self, word: str) -> int:
        """Symbols left of one word after all merges."""
        symbols = list(word.encode().decode("latin-1").translate(self.letters))
        n, ranks = len(symbols), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get((a, b))) is not None]
        heapify(heap)
        left = n
        while heap:
            _, i, a, b = heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[j] = a + b, ""
            after[i] = k = after[j]
            left -= 1
            if k < n:
                before[k] = i
                if (rank := ranks.get((a + b, symbols[k]))) is not None:
                    heappush(heap, (rank, i, a + b, symbols[k]))
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], a + b))) is not None:
                heappush(heap, (rank, h, symbols[h], a + b))
        return left
