"""Conversations as training texts of bounded length.

A conversation is cut between turns into windows within a token budget.  Sums
of the tokens up to each turn say where a window ends.  Every window starts with
the conversation's system turn and with the last turns before it, as far as
these fit their own share of the budget.  Repeated turns give context alone: only
assistant turns that a window brings for the first time are learned from, so each
is learned from once.

In a text, a turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  A ``<|`` inside a
role or text gets a backslash after its ``<``, one more if it has some already, so
no message can forge a turn and the original can be read back.

Turns are sorted by ``turn``, NULL first; turns with the same number follow by role
and text, and repeated rows stay.  A NULL role or text is an empty one.  A turn over
the budget has a window to itself and is never cut.  Long conversations are handled
in parts of 256 turn numbers, each in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Tokens of a window, and how many of them repeated turns may take.
BUDGET, HISTORY = 2048, 512
#: Turn numbers handled together, and how many of the last ones the next part may repeat.
PART, CARRIED = 256, 16
#: Tokens that mark a turn, and its role.
TURN_TOKENS = 4

_SYSTEM, _EARLIER, _OWN = 0, 1, 2


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def estimated_tokens(text: Column) -> Column:
    """Up to four letters, a digit or a sign count as one token."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}|[^\s\p{L}\p{N}]"))


def _dealt(turns: DataFrame) -> DataFrame:
    """Turns by part, with those that a part repeats from earlier ones."""
    part = F.coalesce(F.floor(F.col("turn") / PART), F.lit(-2**40))
    follows = F.col("turn") - part * PART >= PART - CARRIED
    here = F.struct(part.alias("part"), F.lit(_OWN).alias("kind"))
    next_part = F.struct((part + 1).alias("part"), F.lit(_EARLIER).alias("kind"))
    own = turns.select("*", F.inline(F.when(follows, F.array(here, next_part)).otherwise(F.array(here))))
    # The system turn goes to all later parts; few conversations have any.
    later = own.where(f"kind = {_OWN}").groupBy("conv_id").agg(
        F.min("part").alias("_first"), F.collect_set("part").alias("_parts")).where(F.size("_parts") > 1)
    systems = own.where((F.col("kind") == _OWN) & (F.col("role") == "system")).join(
        later.select(F.col("conv_id").alias("_conv"), "_parts"), F.col("conv_id").eqNullSafe(F.col("_conv")))
    first = systems.groupBy("conv_id", "_parts").agg(
        F.min(F.struct("part", "turn", "role", "text", "tokens")).alias("_turn"))
    system = first.select("conv_id", "_turn.*", F.explode("_parts").alias("_to")).where("_to > part").select(
        "conv_id", "turn", "role", "text", "tokens", F.col("_to").alias("part"), F.lit(_SYSTEM).alias("kind"))
    return own.unionByName(system)


def windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY,
            tokens=estimated_tokens) -> DataFrame:
    """The training texts of all conversations.

    Returns ``conv_id``, ``part`` and ``window`` (their order), ``text``, ``repeated``
    (turns at its start that earlier windows brought) and ``learned``: start, from 1,
    and length in characters of each assistant text to learn from.
    ``tokens`` counts the tokens of a text column.
    """
    text = escaped(F.coalesce("text", F.lit("")))
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        escaped(F.coalesce("role", F.lit(""))).alias("role"), text.alias("text"),
        (tokens(text) + TURN_TOKENS).cast("long").alias("tokens"))
    in_order = Window.partitionBy("conv_id", "part").orderBy("kind", "turn", "role", "text")
    summed = (_dealt(turns).withColumn("at", F.row_number().over(in_order))
              .withColumn("upto", F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    parts = summed.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(
        F.struct("at", "upto", "tokens", "kind", "role", "text"))).alias("turns"))

    own = F.filter("turns", lambda t: t["kind"] == _OWN)
    system = F.get(F.filter("turns", lambda t: (t["role"] == "system") & (t["kind"] != _EARLIER)), F.lit(0))
    room = F.greatest(F.lit(budget - history) - F.coalesce(F.col("system.tokens"), F.lit(0)), F.lit(0))

    def start_or_go_on(state: Column, turn: Column) -> Column:
        """A turn that ends beyond the window's last token starts the next window."""
        begins = turn["upto"] > state["last"]
        before = turn["upto"] - turn["tokens"]
        return F.struct(
            F.when(begins, before + F.col("room")).otherwise(state["last"]).alias("last"),
            F.when(begins, F.concat(state["starts"], F.array(F.struct(turn["at"].alias("at"), before.alias("before")))))
            .otherwise(state["starts"]).alias("starts"))

    nothing = F.struct(F.lit(-1).cast("long").alias("last"),
                       F.array().cast("array<struct<at: int, before: bigint>>").alias("starts"))
    cut = (parts.withColumn("own", own).where(F.size("own") > 0).withColumn("system", system)
           .withColumn("room", room)
           .withColumn("starts", F.aggregate("own", nothing, start_or_go_on)["starts"]))

    def content(start: Column, i: Column) -> Column:
        """A window's number, first new turn, and turns."""
        end = F.coalesce(F.get("starts", i + 1)["at"], F.lit(2**31 - 1))
        recent = (t_before := F.col("starts")[i]["before"]) - history
        return F.struct(i.alias("window"), start["at"].alias("first"), F.filter("turns", lambda t: (t["at"] < end) & (
            (t["at"] >= start["at"]) | (t["at"] == F.coalesce(F.col("system.at"), F.lit(0)))
            | ((t["upto"] <= t_before) & (t["upto"] - t["tokens"] >= recent)))).alias("turns"))

    each = cut.select("conv_id", "part", F.inline(F.transform("starts", content)))

    def write(state: Column, turn: Column) -> Column:
        """Appends a turn, and notes where its text stands if it is to be learned."""
        opening = F.concat(F.lit(START), turn["role"], F.lit(ROLE_END))
        place = F.struct((state["length"] + F.length(opening) + 1).alias("start"), F.length(turn["text"]).alias("length"))
        learned = (turn["role"] == "assistant") & (turn["at"] >= F.col("first"))
        return F.struct(
            (state["length"] + F.length(opening) + F.length(turn["text"]) + len(END)).alias("length"),
            F.when(learned, F.concat(state["learned"], F.array(place))).otherwise(state["learned"]).alias("learned"))

    empty = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start: int, length: int>>").alias("learned"))
    return each.select(
        "conv_id", "part", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(
            F.lit(START), t["role"], F.lit(ROLE_END), t["text"], F.lit(END))), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["at"] < F.col("first"))).alias("repeated"),
        F.aggregate("turns", empty, write)["learned"].alias("learned"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a training text."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ROLE_END, 1)
        said = F.substr(piece, F.length(role) + len(ROLE_END) + 1)
        return F.struct(unescaped(role).alias("role"),
                        unescaped(F.replace(said, F.lit(END), F.lit(""))).alias("text"))

    pieces = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1))), turn)


def window_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from the windows of each conversation.

    Digests of all turns and of all learned text, each turn taken once.
    """
    turns = F.slice(F.col("turns"), F.col("repeated") + 1, F.greatest(F.size("turns"), F.lit(1)))
    read = formatted.withColumn("turns", read_turns(F.col("text"))).select(
        "conv_id", "part", "window", (F.size("turns") - F.col("repeated")).alias("n_turns"),
        F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
        .alias("said"),
        F.array_join(F.transform("learned", lambda place: unescaped(
            F.substr("text", place["start"], place["length"]))), "").alias("learned"),
        F.length("text").alias("chars"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("part", "window", "said", "learned"))).alias("_windows"))

    def joined(name: str) -> Column:
        return F.array_join(F.transform("_windows", lambda w: w[name]), "")

    return whole.select(
        "conv_id", "n_turns", F.sha2(joined("said"), 256).alias("turns_sha256"),
        F.length(joined("learned")).cast("long").alias("loss_chars"),
        F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars")
