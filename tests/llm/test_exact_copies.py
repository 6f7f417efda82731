import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import SCHEMA, documents, odd_rows, prose
from tidyfeed.llm import exact_copies
from tidyfeed.llm.queries import exact_copy_groups

UPPER, LOWER = exact_copies.UPPER, exact_copies.UPPER.lower()


def normalised(text):
    return (text or "").translate(str.maketrans(UPPER, LOWER))


def groups_of(rows):
    ids = defaultdict(list)
    for doc, text in rows:
        ids[normalised(text)].append(doc)
    return ids


class Inbox:
    """A folder of documents that grows, and the memory of the stream that watches it."""

    def __init__(self, spark, folder):
        self.spark, self.files, self.memory = spark, f"{folder}/docs", f"{folder}/memory"

    def deliver(self, rows):
        documents(self.spark, rows).write.mode("append").parquet(self.files)
        exact_copies.remember_documents(self.spark.readStream.schema(SCHEMA).parquet(self.files), self.memory)

    def verdicts(self):
        return exact_copies.judge_copies(self.spark.read.parquet(self.files), self.memory).collect()


def assert_right(got, rows):
    ids = groups_of((r[0], r[1]) for r in rows)
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): own for text, own in ids.items()}
    assert len(got) == len(rows)
    for row in got:
        own = by_digest[row.text_sha256]
        assert row.copies == len(own)
        assert row.keep_id == max((i for i in own if i is not None), default=None)
        assert not row.kept or row.doc_id == row.keep_id
    assert sum(row.kept for row in got) == len(ids)


def test_copies_are_found_across_deliveries(spark, tmp_path):
    inbox = Inbox(spark, tmp_path)
    first = odd_rows() + [(i, prose(i % 9, 30), "s") for i in range(50, 90)]
    inbox.deliver(first)
    assert_right(inbox.verdicts(), first)
    later = [(200, prose(3, 30).upper(), "s"), (201, "Äpfel und ÄPFEL", "s"), (202, "äpfel und äpfel", "s"), (203, "ÄPFEL UND Äpfel", "s"), (None, "", None)]
    inbox.deliver(later)
    assert_right(inbox.verdicts(), first + later)


def test_full_texts_decide(spark):
    docs = documents(spark, [(1, "one text", "s"), (2, "another", "s"), (3, "ONE text", "s")])
    repeated = docs.select(exact_copies.text_digest("text").alias("digest")).distinct()
    exact_copies.compare_texts(docs, repeated, "text")
    # A made-up digest that all texts share stands for a clash.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(exact_copies, "text_digest", lambda text_col: F.lit("same"))
        with pytest.raises(exact_copies.DigestClashError):
            exact_copies.compare_texts(docs, spark.createDataFrame([("same",)], "digest string"), "text")


def test_empty_table(spark, tmp_path):
    inbox = Inbox(spark, tmp_path)
    inbox.deliver([])
    assert inbox.verdicts() == []


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_groups_of_stored_documents(spark, folder, request):
    root = request.getfixturevalue(folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    ids = groups_of(rows)
    got = exact_copy_groups(spark, root).collect()
    want = {doc: (max(ids[normalised(t)]), len(ids[normalised(t)]), hashlib.sha256(normalised(t).encode()).hexdigest()) for doc, t in rows}
    assert len(got) == len(rows)
    for row in got:
        assert (row.keep_id, row.group_size, row.text_sha256) == want[row.doc_id] and row.kept == (row.doc_id == row.keep_id)
