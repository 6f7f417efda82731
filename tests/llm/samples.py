"""Small document tables made up for these tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, fingerprint string, tokens string, row string, id string, shard int, host string, copies string"

WORDS = "river stone bright lantern copper field window garden silver thread harbor winter meadow candle forest".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    out = []
    for i in range(words):
        word = rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"])
        out.append(word + ("." if i % 11 == 10 else "") + ("\n" if i % 37 == 36 else ""))
    return " ".join(out)


def odd_rows() -> list[tuple]:
    """Ids, texts and sources with NULLs, empty and long texts, repeated rows and equal texts."""
    long_text = prose(5, 30_000)
    return [
        (1, prose(1, 120), "a.example"),
        (2, prose(1, 120), "a.example"),
        (3, prose(3, 60), "b.example"),
        (3, prose(3, 60), "b.example"),
        (4, None, "b.example"),
        (5, "", None),
        (6, " \t\n\x0b\x0c\r ", "c.example"),
        (7, long_text, None),
        (8, prose(8, 40), None),
        (9, "naïve café 北京 ½ ² don't stop  \x1c !!  ", "b.example"),
        (10, "one two", ""),
        (None, prose(10, 50), "a.example"),
        (11, "a" * 100_000, "a.example"),
        (12, "again and again the same eight words come back " * 30, "c.example"),
        (13, "text with <|endoftext|> inside", "c.example"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table with further columns whose names operators use for their own results."""
    full = [(i, text, None, source, None, "x", None, "y", "z", -1, "h", "c") for i, text, source in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)
