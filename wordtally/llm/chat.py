"""Chat transcripts seen from every speaker's side.

Every participant of a dialogue gets a rendering of it in which that speaker is the
assistant, all others are named users, and a mask covers exactly what the speaker says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import table

#: Turn numbers in one example; longer dialogues go on in a further example.
TURNS = 512


def _speakers(who: Column) -> Column:
    return F.array_distinct(F.filter(who, lambda w: w.isNotNull() & (w != "system")))


def _of_long_dialogues(said: DataFrame) -> DataFrame:
    """What every part of a dialogue of several parts needs to know of the whole: all speakers,
    and the system turns of the first part that has any."""
    long = said.groupBy("conv_id").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first != last")
    turns = said.join(long.select("conv_id"), "conv_id", "left_semi")
    speakers = turns.groupBy("conv_id").agg(_speakers(F.collect_set("who")).alias("speakers"))
    system = turns.where("who = 'system' and part >= 0").groupBy("conv_id", "part").agg(F.sort_array(F.collect_set(F.struct("at", "who", "said"))).alias("turns"))
    opening = system.groupBy("conv_id").agg(F.min_by("turns", "part").alias("opening"), F.min("part").alias("opened"))
    return speakers.join(opening, "conv_id", "left")


def _rendered(turn: Column, speaker: Column) -> tuple[Column, Column]:
    """A turn's header and the rest, as seen by ``speaker``."""
    header = (
        F.when(turn["who"] == speaker, F.lit("<|assistant|>\n"))
        .when(turn["who"] == "system", F.lit("<|system|>\n"))
        .when(turn["who"].isNull(), F.lit("<|user|>\n"))
        .otherwise(F.concat(F.lit('<|user name="'), F.translate(turn["who"], '"|\n\r', "____"), F.lit('"|>\n')))
    )
    return header, F.concat(turn["said"], F.lit("<|end|>"))


def perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text", per_example: int = TURNS
) -> DataFrame:
    """One row per example and participant: conv_id, part, participant, n_turns, n_own, text, mask.

    ``mask`` lists the spans (start, end exclusive, in code points of ``text``) to learn
    from: the participant's own words with their end mark. System turns are shown to all and
    are nobody's. Turns are ordered by number, then speaker and text; rows that are equal in
    all of these count once. A dialogue longer than ``per_example`` turn numbers goes on in
    further parts: each is rendered for everyone who speaks anywhere in it, and starts with the
    opening system turns. A null text is an empty turn and a null speaker an unnamed user.
    Turns without a number all count and form parts of their own (-1, -2, ...), of about
    ``per_example`` turns each. ``<|`` inside a text is written
    ``< |``, so that texts cannot open or close turns. Other columns are ignored; an empty
    table, or a dialogue with system turns only, has no examples.
    """
    said = turns.select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).cast("long").alias("at"),
        F.col(speaker).cast("string").alias("who"),
        F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"),
    )
    unnumbered = said.where("at is null").groupBy("conv_id").agg(F.ceil(F.count("*") / per_example).alias("pieces"))
    said = said.groupBy("conv_id", "at", "who", "said").agg(F.count("*").alias("times")).join(unnumbered, "conv_id", "left")
    part = F.coalesce(F.floor(F.col("at") / per_example), -1 - F.pmod(F.xxhash64("who", "said"), F.col("pieces")))
    said = said.withColumn("part", part.cast("long"))
    listed = F.sort_array(F.collect_list(F.struct("at", "who", "said", F.when(F.col("at").isNull(), F.col("times")).otherwise(1).cast("int").alias("times"))))
    once = lambda t: F.struct(t["at"].alias("at"), t["who"].alias("who"), t["said"].alias("said"))
    dialogues = said.groupBy("conv_id", "part").agg(listed.alias("turns"))
    dialogues = dialogues.withColumn("turns", F.flatten(F.transform("turns", lambda t: F.array_repeat(once(t), t["times"]))))
    dialogues = dialogues.join(_of_long_dialogues(said), "conv_id", "left")
    opening = F.when(F.col("part") != F.col("opened"), F.col("opening"))
    speakers = F.coalesce("speakers", _speakers(F.transform("turns", lambda t: t["who"])))
    seen = dialogues.select("conv_id", "part", F.coalesce(F.concat(opening, "turns"), "turns").alias("turns"), F.explode(speakers).alias("participant"))

    def piece(t: Column) -> Column:
        header, rest = _rendered(t, F.col("participant"))
        own = F.coalesce(t["who"] == F.col("participant"), F.lit(False))
        return F.struct(F.concat(header, rest, F.lit("\n")).alias("text"), F.length(header).alias("head"), F.length(rest).alias("body"), own.alias("own"))

    pieces = seen.withColumn("pieces", F.transform("turns", piece)).drop("turns")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, p: Column) -> Column:
        begin = state["at"] + p["head"]
        span = F.struct(begin.alias("start"), (begin + p["body"]).alias("end"))
        return F.struct(
            (begin + p["body"] + 1).alias("at"),
            F.when(p["own"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    masks = F.aggregate("pieces", start, step, lambda state: state["spans"])
    return pieces.select(
        "conv_id", "part", "participant",
        F.size("pieces").alias("n_turns"),
        F.size(F.filter("pieces", lambda p: p["own"])).alias("n_own"),
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"),
        masks.alias("mask"),
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored conversation from the side of each participant."""
    return perspectives(table(spark, tables_dir, "conversations"))
