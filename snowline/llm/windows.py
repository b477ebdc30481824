"""Chat training windows: conversations formatted into texts of a bounded number of tokens.

Prefix sums of the turns' tokens cut each conversation between turns. Every window begins with
the conversation's system turn and with a few turns from just before the cut, so that a reply
keeps its context. What a window repeats is masked: each assistant text is learned once.

A turn is written as ``<s>role``, a line break, the text and ``</s>``. Control strings inside
a text get a backslash after their first character (``<\\s>``), which reading removes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY_TOKENS = 512
HISTORY_TURNS = 4
MARK_TOKENS = 4  # a turn's own marks and role
LEARNED_ROLE = "assistant"
# Strings that tokenizers take for turn marks, after their first character.
CONTROL = r"(?=/?s>|/?INST\]|\|[^|<>]*\|>)"
# About four letters or digits a token, and one for each other visible character.
TOKEN = r"[\p{L}\p{N}]{1,4}|[^\s\p{L}\p{N}]"
TURN = r"<s>([^\n]*)\n([\s\S]*?)</s>"


def escape(text: Column) -> Column:
    """``text`` without control strings; one that is escaped already gets a further backslash."""
    return F.regexp_replace(text, rf"([<\[]\\*){CONTROL}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\{CONTROL}", "$1")


def estimated_tokens(text: Column) -> Column:
    return F.regexp_count(text, F.lit(TOKEN)) + MARK_TOKENS


def place_turns(turns: DataFrame, tokens: Column, budget: int, history: int) -> DataFrame:
    """Each turn with its position and the windows that hold it: its own, and those that repeat it.

    A cut falls where the tokens so far pass a multiple of the room for new turns, less the
    conversation's longest ordinary turn, so that the last turn of a window still fits. A turn
    that fills over half the room stands alone.
    """
    rows = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    before, all_rows = rows.rowsBetween(Window.unboundedPreceding, -1), rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    system = F.col("system")
    placed = turns.withColumns({"position": F.row_number().over(rows), "tokens": tokens})
    placed = placed.withColumn("system", (F.col("position") == 1) & (F.col("role") == "system"))
    placed = placed.withColumn("room", F.greatest(F.lit(1), budget - history - F.coalesce(F.max(F.when(system, F.col("tokens"))).over(all_rows), F.lit(0))))
    placed = placed.withColumns({"tokens": F.when(system, 0).otherwise(F.col("tokens")), "long": (~system & (2 * F.col("tokens") > F.col("room"))).cast("int")})
    step = F.greatest(F.lit(1), F.col("room") - F.coalesce(F.max(F.when(F.col("long") == 0, F.col("tokens"))).over(all_rows), F.lit(0)))
    placed = placed.withColumns({"step": step, "start": F.coalesce(F.sum("tokens").over(before), F.lit(0))})
    # All three terms only grow, and a long turn adds one both before and after itself.
    cell = F.floor(F.col("start") / F.col("step")) + F.sum("long").over(so_far) + F.coalesce(F.sum("long").over(before), F.lit(0))
    placed = placed.withColumn("cell", cell)
    placed = placed.withColumn("first", (F.col("cell") != F.coalesce(F.lag("cell").over(rows), F.lit(-1))).cast("int"))
    placed = placed.withColumn("window", F.sum("first").over(so_far))

    def repeated_in(turns_later: int) -> Column:
        """The window that begins so many turns later, if this turn is close enough to it."""
        later = lambda name: F.lead(name, turns_later).over(rows)
        return F.when(~system & (later("first") == 1) & (later("start") - F.col("start") <= history), later("window"))

    following = F.array_compact(F.array(*[repeated_in(n) for n in range(1, HISTORY_TURNS + 1)]))
    windows = F.max("window").over(all_rows)
    repeats = F.when(system & (windows > 1), F.sequence(F.lit(2).cast("long"), windows)).otherwise(following)
    return placed.select("conv_id", "position", "role", "text", "window", repeats.alias("repeats"))


def chat_windows(turns: DataFrame, tokens: Column | None = None, budget: int = BUDGET, history: int = HISTORY_TOKENS) -> DataFrame:
    """(conv_id, window, text, repeated, loss): every conversation as one or more training texts.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored unless
    ``tokens``, a turn's number of tokens (default: estimated from its text), uses them. Turns
    are taken by number, null first, equal ones by role and text; repeated rows are repeated
    turns. A null role or text is empty, and rows without ``conv_id`` are left out. An empty
    table has no windows.

    A window holds at most ``budget`` tokens, unless a single turn and what it repeats is
    longer: turns are never cut. Its first ``repeated`` turns stand in an earlier window, too.
    ``loss`` lists the places (``start`` from 0 and ``length``, in characters of ``text``) of the
    assistant texts to learn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id IS NOT NULL").withColumns({"role": role, "text": text})
    placed = place_turns(turns, F.greatest(F.lit(1), estimated_tokens(F.col("text")) if tokens is None else tokens), budget, history)
    head, body = F.concat(F.lit("<s>"), F.url_encode("role"), F.lit("\n")), escape(F.col("text"))
    written = placed.select("conv_id", "position", "window", "repeats", head.alias("head"), body.alias("body"), (F.col("role") == LEARNED_ROLE).alias("learned"))
    held = F.explode(F.concat(F.array("window"), "repeats")).alias("held")
    turn = F.struct("position", (F.col("held") != F.col("window")).alias("again"), "learned", "head", "body")
    windows = written.select("*", held).groupBy("conv_id", F.col("held").alias("window")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def add_turn(so_far: Column, turn: Column) -> Column:
        begin = so_far["end"] + F.length(turn["head"])
        place = F.struct(begin.alias("start"), F.length(turn["body"]).alias("length"))
        places = F.when(turn["learned"] & ~turn["again"], F.concat(so_far["loss"], F.array(place))).otherwise(so_far["loss"])
        return F.struct((begin + F.length(turn["body"]) + len("</s>")).alias("end"), places.alias("loss"))

    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    pieces = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("</s>")))
    return windows.select(
        "conv_id", "window", F.array_join(pieces, "").alias("text"), F.size(F.filter("turns", lambda t: t["again"])).alias("repeated"),
        F.aggregate("turns", none, add_turn)["loss"].alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """What the texts of ``chat_windows`` say: (conv_id, window, turns, learned, characters).

    ``turns`` are the (role, text) that no earlier window holds, ``learned`` the texts under the
    loss mask.
    """
    roles, texts = (F.regexp_extract_all("text", F.lit(TURN), F.lit(part)) for part in (1, 2))
    turns = F.filter(F.arrays_zip(roles.alias("role"), texts.alias("text")), lambda _, at: at >= F.col("repeated"))
    return windows.select(
        "conv_id", "window", F.transform(turns, lambda t: F.struct(F.url_decode(t["role"]).alias("role"), unescape(t["text"]).alias("text"))).alias("turns"),
        F.transform("loss", lambda at: unescape(F.substr("text", at["start"] + 1, at["length"]))).alias("learned"),
        F.length("text").alias("characters"),
    )


def window_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows: sizes and digests of all turns and of all learned text.

    ``turns_sha256`` is over each turn's role and text, a line break after both; ``loss_sha256``
    is over the learned texts with nothing between.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("window", said.alias("said"), F.array_join("learned", "").alias("learned"))
    parts = read_windows(windows).select("conv_id", F.size("turns").alias("turns"), "characters", part.alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sum("turns").alias("n_turns"), F.sum("characters").alias("formatted_chars"), F.sort_array(F.collect_list("part")).alias("parts"))
    said, learned = F.array_join("parts.said", ""), F.array_join("parts.learned", "")
    return whole.select(
        F.col("conv_id").cast("long"), "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
