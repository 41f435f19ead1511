"""Training conversations from trees of replies.

Each message answers at most one other, so a thread is a tree and every way from its
root to a leaf reads as a conversation.  Self-joins find those ways: each round joins
the links with themselves and doubles how far up they reach, so a thread of a thousand
turns takes ten rounds.  The branches with the best total score are then formatted.

    <|im_start|>role
    text<|im_end|>

Control strings inside roles and texts are escaped, so a text cannot open a turn, and
``turns`` reads the exact messages back from the formatted text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxingest.sources import storage

START, END = "<|im_start|>", "<|im_end|>\n"
# What is escaped, in order; reading back undoes it in reverse order.
_ESCAPES = (("\\", "\\b"), ("<|", "<\\p"))
_ROLE_ESCAPES = (*_ESCAPES, ("\n", "\\n"))


def _replace(text: Column, pairs) -> Column:
    return reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def escape(text: Column, escapes=_ESCAPES) -> Column:
    return _replace(text, escapes)


def unescape(text: Column, escapes=_ESCAPES) -> Column:
    return _replace(text, [(b, a) for a, b in reversed(escapes)])


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree``, ``leaf``, ``id`` and ``up`` (steps above the leaf) of the messages on the best paths.

    ``messages`` has ``tree``, ``id``, ``parent`` and ``score``, one row per tree and id.
    A tree may have several roots: a message whose parent is null or missing is one.
    Branches rank by the sum of their scores (null counts as 0), then by the leaf's id.
    Messages whose parents run in a circle are on no path.
    """
    spark = messages.sparkSession
    folder = storage.new_run_dir(spark, "reply-trees")
    links = messages.select("tree", "id", F.col("parent").alias("to"), F.coalesce("score", F.lit(0)).cast("double").alias("total"))
    known = links.select("tree", F.col("id").alias("to"), F.lit(True).alias("found"))
    links = links.join(known, ["tree", "to"], "left").select("tree", "id", F.when(F.col("found"), F.col("to")).alias("to"), "total")
    levels = []
    size = None
    while True:
        path = f"{folder}/up-{len(levels)}"
        links.write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        levels.append(links)
        count, open_links = links.agg(F.count("*"), F.count("to")).first()
        size = size or count
        ended = [level.where("to is null") for level in levels]
        if not open_links or 1 << len(levels) > 2 * size:
            break
        # Only links that go on are joined again, with those that end and those of their own length.
        upper = reduce(DataFrame.union, ended[:-1], links)
        upper = upper.select("tree", F.col("id").alias("to"), F.col("to").alias("further"), F.col("total").alias("more"))
        links = links.where("to is not null").join(upper, ["tree", "to"]).select(
            "tree", "id", F.col("further").alias("to"), (F.col("total") + F.col("more")).alias("total")
        )
    answered = levels[0].select("tree", F.col("to").alias("id")).where("id is not null").distinct()
    leaves = reduce(DataFrame.union, ended).join(answered, ["tree", "id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "id"))
    paths = leaves.withColumn("place", place).where(F.col("place") <= branches).select(
        "tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up")
    )
    # Far steps first: each message on a path is then reached once.
    for k, level in reversed(list(enumerate(levels))):
        higher = level.where("to is not null").select("tree", "id", "to")
        steps = F.array(F.struct("id", "up"), F.struct(F.col("to").alias("id"), (F.col("up") + (1 << k)).alias("up")))
        paths = paths.join(higher, ["tree", "id"], "left").select(
            "tree", "leaf", F.explode(F.when(F.col("to").isNull(), F.slice(steps, 1, 1)).otherwise(steps)).alias("step")
        ).select("tree", "leaf", "step.*")
    return paths


def format_replies(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One conversation per chosen path: ``tree``, ``leaf``, ``formatted`` and ``trained``.

    ``messages`` has ``tree``, ``id``, ``parent``, ``score``, ``role`` and ``text``; a null
    role or text is an empty one, and of rows with the same tree and id the least counts.
    ``trained`` lists the start (from 0) and length, in characters of ``formatted``, of the
    texts to learn from: those of ``trained_role``, without their markers.
    """
    own = F.struct("parent", "score", "role", "text")
    messages = messages.groupBy("tree", "id").agg(F.min(own).alias("m")).select("tree", "id", "m.*")
    role = escape(F.coalesce("role", F.lit("")), _ROLE_ESCAPES)
    turns = best_paths(messages, branches).join(messages.select("tree", "id", "role", "text"), ["tree", "id"]).select(
        "tree", "leaf", "up",
        (F.col("role") == trained_role).alias("learn"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
    )
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + len(END)
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head")
    rows = turns.select("*", F.when(F.col("learn"), F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))).alias("span"))
    whole = F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"), "span")))
    return rows.groupBy("tree", "leaf").agg(whole.alias("turns")).select(
        "tree", "leaf",
        F.array_join("turns.turn", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("trained"),
    )


def turns(formatted: Column) -> Column:
    """The messages of a formatted conversation: an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda p: F.struct(
        unescape(F.substring_index(p, "\n", 1), _ROLE_ESCAPES).alias("role"),
        unescape(F.substring(p, F.locate("\n", p) + 1, F.length(p) - F.locate("\n", p) - len(END))).alias("text"),
    ))


def trained_texts(formatted: Column, trained: Column) -> Column:
    """The texts that ``trained`` marks in a formatted conversation."""
    return F.transform(trained, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int"))))


def chained(rows: DataFrame) -> DataFrame:
    """Messages for ``format_replies`` from plain conversations, in which each turn answers the last.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns go by ``turn``, null first, and
    ties by role and text; every row is a turn, repeated ones too.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return rows.select(F.col("conv_id").alias("tree"), place.alias("id"), "role", "text").select(
        "*", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score")
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Plain conversations, formatted and read back: counts and digests of turns and trained texts."""
    chats = format_replies(chained(rows)).select(
        "tree", "formatted", turns(F.col("formatted")).alias("turns"),
        F.array_join(trained_texts(F.col("formatted"), F.col("trained")), "").alias("learnt"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
