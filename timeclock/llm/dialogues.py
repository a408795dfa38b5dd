"""Training dialogues from every participant's point of view.

A conversation among several people is rendered once per participant: that
speaker's messages become the assistant's, all others come from named users, and
only the assistant's words are marked for the training loss.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: New turns in one row; longer conversations go on in further parts, so none has to fit one task.
PART_TURNS = 64


def header(role: Column, speaker: Column) -> Column:
    """Start of a message as seen by ``speaker``; system messages keep their role."""
    name = F.regexp_replace(role, r"[\s<>|]+", "_")
    part = F.when(role == "system", "system").when(role == speaker, "assistant").otherwise(F.concat(F.lit("user name="), name))
    return F.concat(F.lit("<|im_start|>"), part, F.lit("\n"))


def rotate_perspectives(messages: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, part and participant who speaks in it: ``conv_id, speaker, part, text, trained``.

    A further part starts with all earlier system messages and the turns of the part
    before it, which are context and not trained again.

    ``messages`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  ``role`` names the speaker.  ``trained`` lists the stretches
    (start and end in code points, end exclusive) that the speaker wrote, their end
    mark included.  Messages are ordered by turn, ties by role and text; those
    without a turn come first.  Repeated messages count once; a null text is empty;
    a null role is the speaker ``unknown``; a conversation of system messages alone
    has no participant and no row.  Marks inside a text are broken by a space.
    """
    turn = F.col("turn").cast("long")
    # As a struct, a null id equals itself.
    rows = messages.select(
        F.struct("conv_id").alias("id"),
        F.floor(F.coalesce(turn, F.lit(0)) / part_turns).alias("part"),
        F.struct(turn.alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text")).alias("message"),
    ).distinct()
    parts = rows.groupBy("id", "part").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    before = F.lag("part").over(Window.partitionBy("id").orderBy("part"))
    later = rows.select("id", "part").distinct().withColumn("before", before).filter("before is not null")
    carried = parts.withColumnRenamed("part", "before").join(later, ["id", "before"]).select("id", "part", F.col("messages").alias("carried"))
    rules = rows.filter("message.role = 'system'").withColumnRenamed("part", "of").join(later, "id").filter("of < before")
    rules = rules.groupBy("id", "part").agg(F.array_sort(F.collect_list("message")).alias("rules"))
    whole = parts.join(carried, ["id", "part"], "left").join(rules, ["id", "part"], "left")
    names = F.transform(F.filter("messages", lambda m: m["role"] != "system"), lambda m: m["role"])
    each = whole.withColumn("speaker", F.explode(F.array_distinct(names)))

    speaker, end = F.col("speaker"), F.lit("<|im_end|>\n")

    def render(column: str, new: bool) -> Column:
        own = (lambda m: m["role"] == speaker) if new else (lambda m: F.lit(False))
        pieces = F.transform(column, lambda m: F.struct(header(m["role"], speaker).alias("head"), F.concat(m["text"], end).alias("body"), own(m).alias("own")))
        return F.coalesce(pieces, F.array())

    each = each.withColumn("pieces", F.concat(render("rules", False), render("carried", False), render("messages", True)))
    span = "struct<start:int,end:int>"

    def add(done: Column, piece: Column) -> Column:
        start = done["length"] + F.length(piece["head"])
        stop = start + F.length(piece["body"])
        new = F.when(piece["own"], F.array(F.struct(start.alias("start"), (stop - 1).alias("end")))).otherwise(F.array().cast(f"array<{span}>"))
        return F.struct(stop.alias("length"), F.concat(done["spans"], new).alias("spans"))

    empty = F.struct(F.lit(0).alias("length"), F.array().cast(f"array<{span}>").alias("spans"))
    trained = F.aggregate("pieces", empty, add, lambda done: done["spans"])
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "")
    return each.select("id.conv_id", "speaker", "part", text.alias("text"), trained.alias("trained"))
