"""Every query over stored documents, compared with plain Python that follows the definition of its columns."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_simhash import plain_fingerprint, plain_groups
from tidyfeed.llm import queries
from tidyfeed.llm.licenses import PHRASES
from tidyfeed.llm.vocabulary import default_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return {doc: tokenizer.encode(text, add_special_tokens=False).ids for doc, text in texts.items()}


def by_doc(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_packed_pieces(spark, root, ids):
    pieces = defaultdict(list)
    windows = defaultdict(list)
    for r in queries.packed_pieces(spark, root).collect():
        whole = ids[r.doc_id] + [1]
        assert r.doc_tokens == len(whole)
        assert r.ids_crc32 == zlib.crc32(np.array(whole[r.start : r.start + r.length], "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        windows[r.sequence_id].append((r.offset, r.length))
    for spans, total in [(pieces[doc], len(whole) + 1) for doc, whole in ids.items()] + [(w, None) for w in windows.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == total if total else at <= 2048


def test_quality_verdicts(spark, root, texts):
    found = by_doc(queries.quality_verdicts(spark, root))
    for doc, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({i + k for i, w in enumerate(windows) if w in often for k in range(8)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = found[doc]
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_shard_assignments(spark, root, texts):
    found = by_doc(queries.shard_assignments(spark, root))
    slots = defaultdict(list)
    for doc, text in texts.items():
        r, raw = found[doc], text.encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 16, zlib.crc32(raw), "rows", None)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_near_duplicate_components(spark, root, texts):
    found = by_doc(queries.near_duplicate_components(spark, root))
    marks = [(doc, plain_fingerprint(text)) for doc, text in texts.items()]
    for (doc, mark), first in zip(marks, plain_groups(marks)):
        assert (found[doc].fingerprint, found[doc].component_id) == (f"{mark % (1 << 64):016x}", first)


def test_document_token_counts(spark, root, texts, ids):
    for doc, r in by_doc(queries.document_token_counts(spark, root)).items():
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[doc].encode()), len(ids[doc]), len(ids[doc]) > 512)


def test_source_mixture(spark, root, texts):
    found = by_doc(queries.source_mixture(spark, root))
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source").collect()}
    sizes = Counter()
    for doc, text in texts.items():
        sizes[source[doc]] += len(WORD.findall(text))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_sources, target = 1.5 * sum(sizes.values()), set(order), {}
    while full := {s for s in open_sources if left * weight[s] / sum(weight[o] for o in open_sources) >= 2 * sizes[s]}:
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_sources -= full
        if not open_sources:
            break
    target |= {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
    for doc, r in found.items():
        size = len(WORD.findall(texts[doc]))
        assert (r.size, r.source_size) == (size, sizes[source[doc]])
        assert r.target == pytest.approx(target[source[doc]])
        assert r.taken in (0, size, 2 * size)


def test_license_labels(spark, root, texts):
    for doc, r in by_doc(queries.license_labels(spark, root)).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[doc]))
        places = [(i, label) for phrase, label in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = sorted(i for i, _ in places) or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), starts[0], starts[-1])
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        labels = r.labels.split(",") if r.labels else []
        assert labels == sorted(set(labels)) and {label for _, label in places} <= set(labels)
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(labels)


def test_url_verdicts(spark, root):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url").collect()}
    found = queries.url_verdicts(spark, root).collect()
    assert len(found) == len(urls)
    for r in found:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[1] if fits else None)
        assert r.verdict == max(fits)[2] if fits else r.verdict in ("allow", "block")


def test_nearest_embeddings(spark, root):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    usable = {i: np.array(v, float) for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    found = defaultdict(list)
    for r in sorted(queries.nearest_embeddings(spark, root).collect()):
        found[r.query_id].append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    assert set(found) == {i for i in usable if i % 100 == 0}
    hits = 0
    for query, got in found.items():
        near = sorted((float(np.sqrt(((v - usable[query]) ** 2).sum())), i) for i, v in usable.items() if i != query and len(v) == len(usable[query]))
        assert got == sorted(got) and all(abs(dict((i, s) for s, i in near)[i] - s) < 1e-9 for s, i in got)
        hits += len({i for _, i in near[:10]} & {i for _, i in got})
    assert hits >= 0.9 * 10 * len(found)
