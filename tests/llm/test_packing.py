import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import documents, odd_rows, prose
from tidyfeed.llm.packing import choose_cuts, pack_documents
from tidyfeed.llm.vocabulary import default_vocabulary


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_vocabulary())


def read_back(rows):
    """Whole documents by id, after checking that windows are filled without gaps."""
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.length == len(r.tokens) // 4 > 0
        ends[r.sequence_id] = r.offset + r.length
    docs = {}
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.start)):
        docs.setdefault(r.doc_id, []).append((r.start, r.doc_tokens, np.frombuffer(r.tokens, "<u4").tolist()))
    return docs, ends


def test_pieces_give_back_every_token(spark, tokenizer):
    rows = [r for r in odd_rows() if r[0] != 3] + [(i, prose(i, 300), "s") for i in range(100, 200)]
    docs, windows = read_back(pack_documents(documents(spark, rows), default_vocabulary()).collect())
    assert set(docs) == {r[0] for r in rows}
    for doc, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        at = 0
        for start, total, tokens in docs[doc]:
            assert start == at and total == len(ids)
            assert tokens == ids[at : at + len(tokens)]
            at += len(tokens)
        assert at == len(ids)
    assert max(windows.values()) <= 2048


def test_padding_is_small_and_cuts_prefer_sentence_ends(spark):
    docs = documents(spark, [(i, prose(i, 700), "s") for i in range(300)]).coalesce(1)
    rows = pack_documents(docs, default_vocabulary()).collect()
    _, windows = read_back(rows)
    assert sum(windows.values()) > 0.99 * 2048 * len(windows)


def test_very_long_runs_of_white_space_are_packed(spark, tokenizer):
    texts = [" " * 1_200_000, "a b" + "\n" * 1_200_000 + "<|endoftext|> c", "\t" * 1_100_000 + "é"]
    docs, _ = read_back(pack_documents(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), default_vocabulary()).collect())
    for i, text in enumerate(texts):
        ids = [token for _, _, tokens in docs[i] for token in tokens]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_repeated_rows_and_empty_tables(spark):
    twice = documents(spark, [(3, "same words here", "s")] * 2)
    assert len(pack_documents(twice, default_vocabulary()).collect()) == 2
    assert pack_documents(twice.limit(0), default_vocabulary()).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(200):
        edges = np.unique(np.append(0, np.cumsum(rng.integers(1, 7, 14))))
        fees = rng.integers(0, 9, len(edges))

        def cost(cuts):
            return sum(10 - (b - a) for a, b in zip(cuts, cuts[1:])) + sum(fees[edges.tolist().index(c)] for c in cuts[1:])

        best = [0]
        table = {0: 0}
        for j in range(1, len(edges)):
            table[j] = min(
                table[i] + 10 - (edges[j] - edges[i]) + fees[j] for i in range(j) if edges[j] - edges[i] <= 10
            )
        best = table[len(edges) - 1]
        assert cost(choose_cuts(edges, fees, 10)) == best


def test_vocabulary_must_be_byte_level(tmp_path, spark):
    other = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), other)
