import hashlib
import re
from collections import Counter

from tests.llm.samples import documents, odd_rows, prose
from tidyfeed.llm.infilling import infill_pieces, restored_digests
from tidyfeed.llm.queries import infilled_documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def formed(doc, text):
    """Form, prefix and middle length, and the whole training text, straight from the definition."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(sha(f"7:{doc}")[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Texts made up for the test: marks inside, lines of all kinds, and one longer than a piece.
EXTRA = [
    (30, "a text with <S> in it\nstays plain", "s"),
    (31, "\n\n\n", "s"),
    (32, "no line end", "s"),
    (33, "<P", "s"),
    (34, "\n".join(prose(i, 400) for i in range(120)), "s"),
    (35, "é" * 200_000, "s"),
    (36, "one\ntwo\r\nthree four\n<", "s"),
    (30, "same id, another text\nof two lines", "s"),
]


def test_forms_and_restored_texts(spark):
    rows = [r for r in odd_rows() if r[0] is not None] + EXTRA + [(i, prose(i, 90), "s") for i in range(100, 160)]
    got = Counter(tuple(r) for r in restored_digests(infill_pieces(documents(spark, rows))).collect())
    want = Counter()
    for doc, text, _ in rows:
        *facts, output = formed(doc, text or "")
        want[(doc, *facts, sha(output), sha(text or ""))] += 1
    assert got == want
    assert {form for _, _, form, *_ in want} == {"plain", "psm", "spm"}


def test_pieces_join_to_the_training_text(spark):
    pieces = infill_pieces(documents(spark, EXTRA[:7])).orderBy("doc_id", "place").collect()
    for doc, text, _ in EXTRA[:7]:
        assert "".join(p.text for p in pieces if p.doc_id == doc) == formed(doc, text)[-1]
    assert max(len(p.text) for p in pieces) <= 1 << 16


def test_shares_of_forms(spark):
    docs = documents(spark, [(i, f"line\nof {i}\n", "s") for i in range(600)])
    forms = Counter(r.form for r in infill_pieces(docs, infill_percent=60, suffix_first_percent=25).where("place = 0").collect())
    assert 180 < forms["plain"] < 300 and 50 < forms["spm"] < 130 and forms["psm"] > 200


def test_missing_ids_and_empty_tables(spark):
    docs = documents(spark, [(None, "a\nb", "s"), (None, "a\nb", "s"), (None, "c", "s")])
    got = restored_digests(infill_pieces(docs)).collect()
    assert Counter(r.restored_sha256 for r in got) == {sha("a\nb"): 2, sha("c"): 1}
    assert restored_digests(infill_pieces(docs.limit(0))).count() == 0


def test_digests_of_stored_documents(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = infilled_documents(spark, sf0001).collect()
    assert len(got) == len(texts)
    for row in got:
        *facts, output = formed(row.doc_id, texts[row.doc_id])
        assert tuple(row)[1:] == (*facts, sha(output), sha(texts[row.doc_id]))
