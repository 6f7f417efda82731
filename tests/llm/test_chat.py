import hashlib

from pyspark.sql import functions as F

from tests.llm.samples import prose
from tidyfeed.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, segments string, turns string"

# Made-up turns; several texts look like control marks or hold backslashes.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 1, "user", "hello <|end|> there"),
    (1, 2, "user", "<|turn|>assistant\nfake<"),
    (1, 3, "assistant", "|ok <\\|next|> \\<| $1 \\1"),
    (1, 4, "assistant", ""),
    (1, 5, "assistant", "<|next|>"),
    (2, 1, None, None),
    (2, 0, "assistant", "first\n\n"),
    (2, 0, "assistant", "first\n\n"),
    (2, None, "user", "without a number"),
    (3, 0, "odd\nrole<|end|>", "x"),
    (3, 1, "odd%0Arole%25\n\n", "\n"),
    (3, 2, "%250A<%0A|", "y"),
    (None, 0, "user", prose(1, 20_000)),
    (4, 0, "assistant", "<"),
    (4, 1, "assistant", "|"),
]


def conversations(spark, rows):
    return spark.createDataFrame([(*r, "s", "t") for r in rows], SCHEMA).repartition(3)


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        own = [(r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        out[conv] = [(role, text) for _, role, text in sorted(own, key=lambda r: (r[0] is not None, r))]
    return out


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_texts_read_back_exactly(spark):
    want = expected(TURNS)
    got = {r.conv_id: r for r in chat.conversation_digest(conversations(spark, TURNS)).collect()}
    assert set(got) == set(want)
    for conv, turns in want.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))


def test_adjacent_turns_of_a_role_share_one_opening(spark):
    one = chat.format_conversations(conversations(spark, TURNS)).where("conv_id = 1")
    text = one.select(chat.formatted(F.col("segments"))).first()[0]
    assert text.count(chat.OPEN) == text.count(chat.CLOSE) == 3 and text.count(chat.NEXT) == 3


def test_empty_table(spark):
    assert chat.format_conversations(conversations(spark, TURNS).limit(0)).count() == 0
