"""Chat formatting after collapsing cumulative snapshots, with DataFrame operations only.

Chat logs often hold a conversation once per turn, each time a little longer. Every turn gets a hash of the
conversation up to it; a conversation whose whole hash is a prefix hash of a longer one is a snapshot of it.
Anti-joins leave the maximal conversations, and only those are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.common import written

_PREFIX = ["prefix", "check", "place"]
#: What tells conversations apart: the id, or the whole row where it has none.
_LOGGED = ["id", "alone"]


def render_turn(role: Column, text: Column) -> Column:
    r"""One turn as text: a role line, the words, an end mark.

    Words can't imitate a mark: ``<|`` in them becomes ``<\|``, and one backslash more is put between the two
    where there are some already, so the original text can be told. A role's ``|>`` gets them as well.
    """
    inside = lambda value: F.regexp_replace(value, r"<(\\*)\|", r"<\\$1|")
    return F.concat(F.lit("<|"), F.regexp_replace(inside(role), r"\|(\\*)>", r"|\\$1>"), F.lit("|>\n"), inside(text), F.lit("<|end|>\n"))


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per maximal conversation: id, n_turns, n_snapshots and rendered text.

    A conversation is dropped if its turns are the first turns of a longer one, or if they equal those of one
    with a smaller id. n_snapshots counts the logged conversations with exactly the same turns, itself
    included. Turns are taken in turn order, then by role and text; repeated rows count once. A null role is
    ``unknown``, a null text is empty, a null turn comes first, and each row with a null id is a conversation of
    its own, so any number of them is spread over the tasks. An empty table gives an empty result; other columns
    are ignored. A conversation is rendered into one value, so memory follows the longest one.
    """
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("unknown")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).distinct()
    rows = rows.withColumn("alone", F.when(F.col("id").isNull(), F.struct("turn", "role", "text")))
    ordered = Window.partitionBy(*_LOGGED).orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(ordered))
    so_far = Window.partitionBy(*_LOGGED).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rolling = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "place", "role", "text")).over(so_far)
    hashed = placed.withColumns({"prefix": rolling(1), "check": rolling(2), "n_turns": F.count("*").over(Window.partitionBy(*_LOGGED))})
    prefixes = written(hashed.select(*_LOGGED, "n_turns", *_PREFIX), "turn-prefixes")

    whole = prefixes.where("place = n_turns").groupBy(*_PREFIX).agg(F.min(F.struct(F.col("id").isNull(), *_LOGGED)).alias("one"), F.count("*").alias("n_snapshots"))
    longer = prefixes.where("place < n_turns").select(*_PREFIX).distinct()
    maximal = written(whole.join(longer, _PREFIX, "left_anti").select("one.id", "one.alone", "n_snapshots"), "maximal-conversations")
    chosen = maximal.alias("chosen")
    kept = placed.alias("placed").join(chosen, [F.col(f"placed.{c}").eqNullSafe(F.col(f"chosen.{c}")) for c in _LOGGED]).select("placed.*", "n_snapshots")
    said = F.sort_array(F.collect_list(F.struct("place", render_turn(F.col("role"), F.col("text")).alias("turn"))))
    return (
        kept.groupBy(*_LOGGED)
        .agg(F.count("*").alias("n_turns"), F.first("n_snapshots").alias("n_snapshots"), said.alias("said"))
        .select(F.col("id").alias(id_col), "n_turns", "n_snapshots", F.array_join("said.turn", "").alias("text"))
    )
