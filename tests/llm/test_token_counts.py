import json
import random

from tokenizers import Tokenizer

from tests.llm.samples import documents, odd_rows
from tidyfeed.llm.token_counts import WordMerger, count_tokens
from tidyfeed.llm.vocabulary import default_vocabulary, read_vocabulary
from tidyfeed.sources.tables import read_table


def test_counts_equal_the_tokenizer_library(spark, sf0001):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    for docs in (documents(spark, odd_rows()), read_table(spark, sf0001, "documents")):
        texts = sorted((str(r.doc_id), len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
        counts = sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in count_tokens(docs, default_vocabulary()).collect())
        assert counts == texts


def test_white_space_of_all_kinds_between_words():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    merger = WordMerger(json.loads(read_vocabulary(default_vocabulary())))
    pick = random.Random(5)
    signs = [" ", " ", " ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "a", "It's", "7", "½", "é", "!", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(pick.choices(signs, k=12))
        assert merger.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_words_are_forgotten_when_the_memory_is_full(monkeypatch):
    monkeypatch.setattr("tidyfeed.llm.token_counts.WORDS_REMEMBERED", 3)
    merger = WordMerger(json.loads(read_vocabulary(default_vocabulary())))
    fresh = WordMerger(merger_spec := json.loads(read_vocabulary(default_vocabulary())))
    text = "many different words fill a very small memory again and again"
    assert merger.count(text) == sum(fresh.merged_length(w) for w in fresh.words.findall(text))
    assert len(merger.known) <= 3 and merger_spec


def test_empty_table(spark):
    assert count_tokens(documents(spark, []), default_vocabulary()).count() == 0
