"""Preference data for training: a shared prompt with a chosen and a rejected completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _rendered(turn: Column) -> Column:
    return F.concat(_head(turn), F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _mask(turns: Column) -> Column:
    """The spans (start, end) of a rendered completion to learn from: what the assistant says, in code points."""
    def added(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(_head(turn))
        end = start + F.length(F.coalesce(turn["text"], F.lit("")))
        spans = F.when(turn["role"] == "assistant", F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(
            F.array().cast("array<struct<start:int,end:int>>"))
        return F.struct((end + 1).alias("at"), F.concat(done["spans"], spans).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), added, lambda done: done["spans"])


def preference_rows(turns: DataFrame) -> DataFrame:
    """Formats pairs of conversations, given as turns (pair_id, side, turn, role, text).

    Side is ``chosen`` or ``rejected``.  The turns in which both sides agree from the start on are
    the prompt, rendered once; the rest of each side is its completion.  Returns pair_id, n_common,
    prompt, chosen, rejected, chosen_mask and rejected_mask, a row for each pair.  Exact repeats of a
    turn count once; turns with the same number follow in order of role and text.  Missing roles and
    texts are written as empty.  If one side is missing or runs out, its completion is empty.
    """
    said = lambda side: F.transform(F.array_distinct(F.sort_array(F.collect_list(F.when(
        F.col("side") == side, F.struct("turn", "role", "text"))))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = turns.groupBy("pair_id").agg(said("chosen").alias("c"), said("rejected").alias("r"))
    apart = F.array_position(F.zip_with("c", "r", lambda x, y: F.coalesce(x.eqNullSafe(y), F.lit(False))), F.lit(False))
    common = F.when(apart > 0, apart - 1).otherwise(F.least(F.size("c"), F.size("r"))).cast("int")
    rest = lambda side: F.slice(side, F.col("n_common") + 1, F.greatest(F.size(side), F.lit(1)))
    return (pairs.withColumn("n_common", common)
            .select("pair_id", "n_common", F.slice("c", F.lit(1), F.col("n_common")).alias("p"), rest("c").alias("c"), rest("r").alias("r"))
            .select("pair_id", "n_common", _text(F.col("p")).alias("prompt"), _text(F.col("c")).alias("chosen"),
                    _text(F.col("r")).alias("rejected"), _mask(F.col("c")).alias("chosen_mask"), _mask(F.col("r")).alias("rejected_mask")))
