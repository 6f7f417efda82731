"""Find customer ids that belong to one person, or may do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.operators.components import connected_components
from tidyfeed.operators.reuse import computed_once
from tidyfeed.sources import tables


def customer_identities(customers: DataFrame) -> DataFrame:
    """``customer_id``, ``person_id`` (the person's smallest id) and ``accounts`` (how many ids they have).

    Two ids are one person's if any records of theirs share an e-mail address, or a name and zip code,
    both without outer spaces and in lower case; links chain. Blank values link nothing. Every value
    links its ids to the smallest of them, so a common value gives as many links as it has ids. Rows
    without an id are left out; repeated rows change nothing.
    """
    known = customers.where("customer_id IS NOT NULL")
    email, name, zip_code = (_compared(F.col(c)) for c in ("email", "name", "address.zip"))
    marks = known.select(
        "customer_id",
        F.explode(F.array(F.struct(email.alias("value"), F.lit("").alias("zip")), F.struct(name.alias("value"), zip_code.alias("zip")))).alias("mark"),
    ).where("mark.value IS NOT NULL AND mark.zip IS NOT NULL").distinct()
    smallest = marks.groupBy("mark").agg(F.min("customer_id").alias("b"), F.count("*").alias("ids")).where("ids > 1")
    links = marks.join(smallest, "mark").select(F.col("customer_id").alias("a"), "b")
    persons = connected_components(links).select(F.col("node").alias("customer_id"), F.col("root").alias("person_id"))
    named = known.select("customer_id").distinct().join(persons, "customer_id", "left").withColumn("person_id", F.coalesce("person_id", "customer_id"))
    return named.join(named.groupBy("person_id").agg(F.count("*").alias("accounts")), "person_id").select("customer_id", "person_id", "accounts")


def _compared(text: Column) -> Column:
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def similar_customer_names(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of customer ids with a record each in one state whose names are at most ``max_edits`` edits apart.

    An edit inserts, deletes or replaces one character. ``customer_a`` is the smaller id and ``edits`` the
    fewest between any two such records, 0 for equal names. Names and states compare without outer
    spaces and in lower case; rows without id, name or state are left out; repeated rows change nothing.
    Different names are compared once, however many customers have them.
    """
    state, name = _compared(F.col("address.state")).alias("state"), _compared(F.col("name")).alias("name")
    held = customers.select("customer_id", state, name).dropna().distinct()
    names = held.groupBy("state", "name").agg(F.count("*").alias("ids"))
    equal = names.where("ids > 1").select("state", "name", F.col("name").alias("other_name"), F.lit(0).alias("edits"))
    pairs = near_names(names, max_edits).unionByName(equal)
    other = held.select(F.col("customer_id").alias("other_id"), "state", F.col("name").alias("other_name"))
    found = pairs.join(held, ["state", "name"]).join(other, ["state", "other_name"])
    # Both ids of an equal name come in either order; one is enough.
    found = found.where("customer_id < other_id OR (customer_id > other_id AND edits > 0)")
    ids = F.least("customer_id", "other_id").alias("customer_a"), F.greatest("customer_id", "other_id").alias("customer_b")
    return found.groupBy(*ids).agg(F.min("edits").alias("edits"))


# Names up to this length are found by what is left of them after deletions; longer ones, which would
# leave too many rests, by the parts they share.
SHORT_NAME = 24


def near_names(names: DataFrame, max_edits: int) -> DataFrame:
    """Pairs ``name``, ``other_name`` of different names of one ``state`` within ``max_edits``, and their ``edits``.

    Candidates share a key, and every pair in reach does: two short names become equal by deleting up to
    ``max_edits`` characters from each. Of two long ones, the shorter is cut into one part more than
    there are edits, so that one part stands unchanged in the longer, moved by at most ``max_edits``.
    Names of a length near the border take part in both searches. A short name has about a hundred keys,
    so names are spread over all shuffle partitions first, however few bytes they are, and only a number
    stands for the name beside each key. Texts are compared once per pair found.
    """
    partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = names.select("state", "name").repartition(partitions, "name")
    names = computed_once(spread.withColumn("id", F.monotonically_increasing_id()))

    def keyed(some: DataFrame, keys: Column) -> DataFrame:
        return some.select("state", "id", F.explode(keys).alias("key")).select("id", F.xxhash64("state", "key").alias("key"))

    short = keyed(names.where(F.length("name") <= SHORT_NAME), _rests(F.col("name"), max_edits))
    long = names.where(F.length("name") > SHORT_NAME - max_edits)
    candidates = _sharing_key(short, short).union(_sharing_key(keyed(long, _parts(max_edits)), keyed(long, _part_places(max_edits)))).distinct()
    others = names.select(F.col("id").alias("other_id"), F.col("state").alias("other_state"), F.col("name").alias("other_name"))
    pairs = candidates.join(names, "id").join(others, "other_id").where("state = other_state")
    return pairs.select("state", "name", "other_name", F.levenshtein("name", "other_name", max_edits).alias("edits")).where("edits >= 0")


def _sharing_key(some: DataFrame, others: DataFrame) -> DataFrame:
    """Numbers of different names that share a key, the smaller as ``id``; a pair may come several times.

    Always a sort-merge join: judged by their names, which are a hundredth of their keys, large sides
    would look small enough to broadcast.
    """
    a, b = some.alias("a"), others.alias("b").hint("merge")
    pairs = a.join(b, F.expr("a.key = b.key AND a.id < b.id" if some is others else "a.key = b.key AND a.id != b.id"))
    return pairs.select(F.least("a.id", "b.id").alias("id"), F.greatest("a.id", "b.id").alias("other_id"))


def _rests(name: Column, deletions: int) -> Column:
    """The name and all that is left of it after up to ``deletions`` single characters are deleted.

    Characters are deleted from left to right, so that every choice of them is made once.
    """
    latest = F.array(F.struct(name.alias("text"), F.lit(1).alias("next")))
    rests = latest["text"]
    for _ in range(deletions):
        latest = F.flatten(F.transform(latest, _one_deleted))
        rests = F.concat(rests, latest["text"])
    return F.array_distinct(rests)


def _one_deleted(rest: Column) -> Column:
    """What is left after one more character is deleted, at or behind the place ``next``."""
    text, after = rest["text"], rest["next"]
    cut = F.transform(
        F.sequence(after, F.greatest(F.length(text), after)),
        lambda i: F.struct(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))).alias("text"), i.alias("next")),
    )
    return F.filter(cut, lambda one: F.length(one["text"]) < F.length(text))


def _part(length: Column, part: int, parts: int) -> tuple[Column, Column]:
    """First character (from 1) and length of one of ``parts`` nearly equal parts of a text."""
    start, end = (F.floor(length * i / parts).cast("int") for i in (part, part + 1))
    return start + 1, end - start


def _key(length: Column, part: int, text: Column) -> Column:
    return F.concat_ws(":", length.cast("string"), F.lit(part), text)


def _parts(max_edits: int) -> Column:
    """The keys of a name's own parts."""
    length = F.length("name")
    return F.array(*[_key(length, i, F.substring(F.col("name"), *_part(length, i, max_edits + 1))) for i in range(max_edits + 1)])


def _part_places(max_edits: int) -> Column:
    """The keys that parts of an equally long or shorter name would have, wherever this name may hold them."""
    keys = []
    for shorter in range(max_edits + 1):
        length = F.length("name") - shorter
        for i in range(max_edits + 1):
            start, size = _part(length, i, max_edits + 1)
            keys += [_key(length, i, F.substring(F.col("name"), F.greatest(start + moved, F.lit(1)), size)) for moved in range(-max_edits, max_edits + 1)]
    return F.array(*keys)


def similar_customer_names_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_customer_names(tables.raw_customers(spark, root))
