"""Chat formatting: render a dialogue once for each participant, who then speaks as the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 128
SYSTEM = "system"
UNKNOWN = "unknown"


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render every dialogue from the view of each participant, as training text with the spans to learn from.

    `turns` has conv_id, turn, role (the speaker) and text. Returns, per conversation, `participant` and `part`:
    `messages` (role, name, content, learn), `text` and `spans`, the character ranges (first, end) of the participant's own
    words in it. The participant's turns become the assistant's; others are users under their own name; system turns stay
    what they are. A conversation with system turns alone has no participant and gives no row.

    Parts hold `turns_per_part` turn numbers each, so a conversation of any length is rendered whole, but never in one
    row. Every later part starts with the system turns of the first one. A `<|` inside a text or a name becomes `< |` in `text`, so that
    no speaker can forge a turn. A null speaker is `unknown`, a null text is empty, turns without a number come last in a part of their own, equal
    rows count once, and different rows of one turn stand in the order of speaker and text.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(UNKNOWN)).alias("speaker"), F.coalesce("text", F.lit("")).alias("content"),
        F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1)).alias("part"),
    ).distinct()
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "content"))).alias("turns"))
    # Parts without a number (-1) come last, like their turns.
    first = F.min(F.when(F.col("part") >= 0, F.col("part")))
    begins = rows.groupBy("conv_id").agg(first.alias("part"))
    system = parts.join(begins.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_first")), F.col("conv_id").eqNullSafe(F.col("_conv")))
    system = system.where("part = _first").select("_conv", "_first", F.filter("turns", lambda t: t["speaker"] == SYSTEM).alias("_system")).where("size(_system) > 0")
    parts = parts.join(system, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    later = F.col("_system").isNotNull() & (F.col("part") != F.col("_first"))
    parts = parts.select("conv_id", "part", F.when(later, F.concat("_system", "turns")).otherwise(F.col("turns")).alias("turns"))
    people = turns.select("conv_id", F.coalesce("role", F.lit(UNKNOWN)).alias("participant")).where(F.col("participant") != SYSTEM).distinct()
    # conv_id is never compared as null = null by a plain join
    views = parts.alias("p").join(people.alias("q"), F.col("p.conv_id").eqNullSafe(F.col("q.conv_id"))).select("p.*", "participant")

    def message(turn):
        own = turn["speaker"] == F.col("participant")
        role = F.when(own, "assistant").when(turn["speaker"] == SYSTEM, SYSTEM).otherwise("user")
        name = F.when(~own & (turn["speaker"] != SYSTEM), turn["speaker"])
        return F.struct(role.alias("role"), name.alias("name"), turn["content"].alias("content"), own.alias("learn"))

    def safe(words):
        return F.replace(words, F.lit("<|"), F.lit("< |"))

    def head(m):
        return F.concat(F.lit("<|"), m["role"], F.coalesce(F.concat(F.lit(":"), safe(m["name"])), F.lit("")), F.lit("|>\n"))

    def extend(state, m):
        first = state["length"] + F.length(head(m))
        end = first + F.length(safe(m["content"]))
        span = F.when(m["learn"], F.array(F.struct(first.alias("first"), end.alias("end")))).otherwise(F.array().cast("array<struct<first:int,end:int>>"))
        return F.struct((end + 1).alias("length"), F.concat(state["spans"], span).alias("spans"))

    views = views.withColumn("messages", F.transform("turns", message))
    start = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<first:int,end:int>>").alias("spans"))
    text = F.array_join(F.transform("messages", lambda m: F.concat(head(m), safe(m["content"]), F.lit("\n"))), "")
    return views.select("conv_id", "participant", "part", "messages", text.alias("text"), F.aggregate("messages", start, extend)["spans"].alias("spans"))
