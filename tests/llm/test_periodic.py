import random

from tests.llm.samples import documents, odd_rows
from tidyfeed.llm.periodic import find_periodic_runs, runs_of, search_text


def runs_by_trying(words, min_words=1, min_repeats=2):
    """Every maximal stretch of every period, the smallest period of each only."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, min_repeats * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_all_runs_of_short_sequences():
    rng = random.Random(4)
    for _ in range(1500):
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))]
        assert sorted(runs_of(words)) == runs_by_trying(words), words


def test_cutting_texts_loses_no_run():
    rng = random.Random(5)
    for _ in range(600):
        words = []
        while len(words) < rng.randint(0, 300):
            phrase = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))]
            words += phrase * rng.choice([1, 1, 1, 2, 3, 4, 7])
            del words[len(words) - rng.randint(0, 2) :]
        for least, repeats in ((6, 4), (3, 3), (1, 2), (12, 5)):
            _, found, _ = search_text(" ".join(words).encode(), least, repeats)
            assert [tuple(run.values()) for run in found] == runs_by_trying(words, least, repeats)


def test_runs_and_collapsed_text_of_odd_rows(spark):
    rows = odd_rows() + [
        (20, "so " + "it goes on and " * 6 + "ends", "s"),
        (21, "no " * 5, "s"),
        (22, "no\n" * 50_000, "s"),
        (23, "a b a b a b a b a b c c c c c c", "s"),
    ]
    got = sorted(find_periodic_runs(documents(spark, rows)).collect(), key=str)
    assert len(got) == len(rows)
    for doc, text, _ in rows:
        words = (text or "").encode().split()
        runs = runs_by_trying(words, 6, 4) if len(words) < 5000 else None
        for row in (r for r in got if r.doc_id == doc):
            assert row.n_words == len(words)
            if runs is None:
                continue
            assert [tuple(run) for run in row.runs] == runs
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    by_id = {r.doc_id: r for r in got}
    assert by_id[20].collapsed == "so it goes on and ends"
    assert by_id[22].collapsed == "no" and tuple(by_id[22].runs[0]) == (0, 50_000, 1)
    assert by_id[23].collapsed == "a b c"


def test_empty_table(spark):
    assert find_periodic_runs(documents(spark, [])).count() == 0
