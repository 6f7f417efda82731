"""Quality rules for documents, judged per text and per host.

Every text is measured with array functions inside its own row. Rule failures are then counted per
host; each host's failure rate is shrunk towards the rate of all hosts by a beta prior fitted to
the hosts themselves, so a host with few documents is not condemned by one bad page. Documents of
a host whose shrunk rate is surely above the limit go, whatever their own text looks like.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.operators.reuse import computed_once

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
    min_words: int = 20,
    max_repeat_share: float = 0.3,
    max_symbol_share: float = 0.1,
    max_host_failures: float = 0.5,
    certainty: float = 2.0,
) -> DataFrame:
    """One row per input row: the id, the text's measures, ``host_failure_rate`` and ``kept``.

    ``base_failed`` says that the text is too short or repeats itself. For the host's rate, texts
    full of symbols count as failures too. ``kept`` is false if the text failed, or if the host's
    posterior failure rate lies above ``max_host_failures`` by ``certainty`` standard deviations.
    A NULL or empty text has no words and fails. NULL is a host of its own. Repeated rows are
    judged alike; an empty table gives no rows; other columns are not read.
    """
    measures = computed_once(measure_texts(docs, id_col, host_col, text_col, min_words, max_repeat_share))
    too_many_symbols = F.col("n_symbols") > max_symbol_share * F.col("word_chars")
    failed = (F.col("base_failed") | too_many_symbols).cast("double")
    hosts = measures.groupBy("host").agg(F.count("*").alias("pages"), F.sum(failed).alias("failures"))
    alpha, beta = fit_beta_prior(hosts)
    a, b = F.col("failures") + alpha, F.col("pages") - F.col("failures") + beta
    rate = a / (a + b)
    verdicts = hosts.select(
        F.col("host").alias("judged_host"),
        rate.alias("host_failure_rate"),
        (rate - certainty * F.sqrt(rate * (1 - rate) / (a + b + 1)) > max_host_failures).alias("host_rejected"),
    )
    return (
        measures.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
        .drop("host", "judged_host", "host_rejected")
        .withColumnRenamed("id", id_col)
    )


def fit_beta_prior(groups: DataFrame) -> tuple[float, float]:
    """Beta parameters that match mean and spread of the groups' rates (``failures`` of ``pages``).

    Only one row of sums reaches the driver. Without spread, or with a single group, the prior is
    the overall rate with the weight of 100 pages; it never weighs less than two pages.
    """
    rate = F.col("failures") / F.col("pages")
    row = groups.agg(
        (F.sum("failures") / F.sum("pages")).alias("overall"),
        F.avg(rate).alias("mean"),
        F.var_samp(rate).alias("spread"),
        F.avg(1 / F.col("pages")).alias("noise"),
    ).first()
    if row is None or row.overall is None:
        return 1.0, 1.0
    mean = min(max(row.overall, 0.001), 0.999)
    between = (row.spread or 0.0) - row.mean * (1 - row.mean) * row.noise  # spread beyond chance
    weight = mean * (1 - mean) / between - 1 if between > 0 else 100.0
    weight = min(max(weight, 2.0), 100.0)
    return mean * weight, (1 - mean) * weight


def measure_texts(
    docs: DataFrame, id_col: str, host_col: str, text_col: str, min_words: int, max_repeat_share: float
) -> DataFrame:
    """``id``, ``host``, word, symbol and repetition counts, and ``base_failed``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    inner = F.btrim(text, F.lit(SPACES))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_RUN))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = docs.select(
        F.col(id_col).alias("id"),
        F.col(host_col).alias("host"),
        F.struct(
            (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("symbols"),
            let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("dup_lines"),
            let(words, _word_counts).alias("of_words"),
        ).alias("m"),
    )
    n, repeated = F.col("m.of_words.n"), F.col("m.of_words.repeated")
    return counted.select(
        "id",
        "host",
        n.alias("n_words"),
        F.col("m.of_words.chars").alias("word_chars"),
        F.col("m.symbols").alias("n_symbols"),
        F.col("m.dup_lines").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        ((n < min_words) | (100 * repeated > round(100 * max_repeat_share) * n)).alias("base_failed"),
    )


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _word_counts(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("bigint").alias("n"),
        F.char_length(F.array_join(words, "")).cast("bigint").alias("chars"),
        F.when(F.size(words) > REPEAT_WINDOW, repeated_words(words)).otherwise(F.lit(0)).cast("bigint").alias("repeated"),
    )


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of consecutive words that occurs at least twice.

    Windows are compared by 64-bit hashes, sorted so that equal ones meet; texts whose windows all
    differ, by far the most, are done after counting the distinct hashes.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))

    def covered(hashed: Column) -> Column:
        ordered = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda pairs: let(F.sort_array(_twice(pairs)), lambda at: _union_length(at, window)))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _twice(pairs: Column) -> Column:
    """Positions whose hash equals that of a neighbour in the sorted pairs."""
    same = F.filter(
        pairs, lambda p, k: p.h.eqNullSafe(F.get(pairs, k - 1).h) | p.h.eqNullSafe(F.get(pairs, k + 1).h)
    )
    return F.transform(same, lambda p: p.i)


def _union_length(starts: Column, window: int) -> Column:
    steps = F.transform(starts, lambda s, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - s, F.lit(window))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)
