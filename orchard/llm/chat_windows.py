"""Conversations as training windows of bounded length, in column expressions only.

Running sums of the turns' tokens cut every conversation into spans of whole turns.  A window holds a span of new turns.  Before them it
repeats the conversation's system turn and the last turns of the span before, up to a limit, so that replies keep their context.  Only new
replies of the assistant count for the loss: ``loss`` marks their text, and repeated ones are masked.

The template puts each turn between marks.  Texts can hold the same strings, so ``<|`` inside a text gets a backslash, and one
that has backslashes already gets one more; ``read_turns`` takes them off again.

Sums are taken and windows put together within blocks of consecutive turn numbers, so a very long conversation is spread over the
tasks and texts are shuffled once.  The first window of a block repeats the system turn, but no turns of the block before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
#: Tokens that the marks and the role of a turn take.
MARKS = 5
#: Turn numbers in one block: two to the power of this.
_BLOCK_BITS = 12


def estimated_tokens(text: Column) -> Column:
    """About how many tokens a text has: one for up to five letters, three digits or any other mark."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,5}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def escaped(text: Column) -> Column:
    """``text`` without the beginning of a mark in it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given; line ends in roles come back too."""
    return F.regexp_replace(F.replace(text, F.lit(LINE), F.lit("\n")), r"<\\(\\*)\|", r"<$1|")


def _with_spans(turns: DataFrame, room: int) -> DataFrame:
    """Turns with the ``span`` of their block that they are new in, whether it is the block's last, and the tokens up to its end.

    A span takes the turns that begin within half of the ``room``.  A turn of more than half stands alone, so only a single
    turn can exceed the room.
    """
    half = room // 2
    block = Window.partitionBy("conv_id", "block")
    order = block.orderBy("turn", "role", "text")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = turns.withColumn("before", before)
    new = ((F.col("tokens") > half) | (F.lag("tokens").over(order) > half)
           | (F.floor(F.col("before") / half) != F.floor(F.lag("before").over(order) / half)))
    spans = placed.withColumn("span", F.sum(F.when(new, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (spans.withColumn("left", F.max(F.col("before") + F.col("tokens")).over(Window.partitionBy("conv_id", "block", "span")) - F.col("before"))
            .withColumn("last", F.col("span") == F.max("span").over(block)))


def chat_windows(turns: DataFrame, room: int = 1536, history: int = 384, tokens: Callable[[Column], Column] = estimated_tokens) -> DataFrame:
    """``conv_id, block, window, text, repeated, loss``: the formatted windows of every conversation, in order of ``block`` and ``window``.

    ``turns`` has a row for each turn: ``conv_id, turn, role, text``; ``turn`` numbers the turns of a conversation.  A window has at most ``room`` tokens of
    new turns, or a single longer one, after the system turn and at most ``history`` tokens of repeated ones.  Its first ``repeated`` turns stand
    in an earlier window too.  ``loss`` lists the start and length, in characters, of the assistant's new texts.

    Null texts and roles are empty ones.  Turns without a number come first, equal numbers go by role and text, and repeated rows
    are all kept.  Turns without a conversation form one of their own and repeat no system turn.  Other columns are not read.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Turns without a number sort before all others, and so does their block.
    sized = rows.withColumn("block", F.coalesce(F.shiftright("turn", _BLOCK_BITS), F.lit(-(1 << 62)))).withColumn("tokens", (tokens(F.col("text")) + MARKS).cast("long"))
    spans = _with_spans(sized, room)
    own, following = (F.struct((F.col("span") + k).cast("long").alias("window"), F.lit(not k).alias("new")) for k in (0, 1))
    # A turn goes into its own window and, if few tokens follow it there, into the next.
    repeats = ~F.col("last") & (F.col("left") <= history)
    dealt = spans.select("conv_id", "block", "turn", "role", "text", F.explode(F.when(repeats, F.array(own, following)).otherwise(F.array(own))).alias("to"))
    grouped = dealt.groupBy("conv_id", "block", "to.window").agg(F.sort_array(F.collect_list(F.struct("to.new", "turn", "role", "text"))).alias("turns"))
    system = rows.where("role = 'system'").groupBy("conv_id").agg(F.min(F.struct("turn", "role", "text")).alias("system"))
    return _formatted(grouped.join(sized.select("conv_id", "block").distinct().join(system, "conv_id"), ["conv_id", "block"], "left"))


def _formatted(windows: DataFrame) -> DataFrame:
    system = F.struct(F.lit(False).alias("new"), F.col("system.turn").alias("turn"), F.col("system.role").alias("role"), F.col("system.text").alias("text"))
    same = lambda t: t["turn"].eqNullSafe(F.col("system.turn")) & (t["role"] == "system") & (t["text"] == F.col("system.text"))
    # The system turn is new in the first window that holds it and goes before all others in later ones.
    earlier = F.col("system").isNotNull() & ~F.exists("turns", lambda t: t["new"] & (t["turn"].eqNullSafe(F.col("system.turn")) | t["turn"].isNull() | (t["turn"] < F.col("system.turn"))))
    turns = F.when(earlier, F.concat(F.array(system), F.filter("turns", lambda t: t["new"] | ~same(t)))).otherwise(F.col("turns"))
    opening = lambda t: F.concat(F.lit(START), F.replace(escaped(t["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    pieces = F.transform(turns, lambda t: F.struct(t["new"].alias("new"), (t["role"] == "assistant").alias("reply"), opening(t).alias("opening"), escaped(t["text"]).alias("text")))
    sizes = F.transform("pieces", lambda p: F.length(p["opening"]) + F.length(p["text"]) + len(END))
    starts = F.transform("pieces", lambda p, k: F.struct(
        (F.aggregate(F.slice("sizes", 1, k), F.lit(0), lambda a, b: a + b) + F.length(p["opening"])).alias("start"), F.length(p["text"]).alias("length"), (p["new"] & p["reply"]).alias("counts")))
    loss = F.transform(F.filter(starts, lambda s: s["counts"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))
    return (windows.select("conv_id", "block", "window", pieces.alias("pieces")).withColumn("sizes", sizes)
            .select("conv_id", "block", "window", F.concat_ws("", F.transform("pieces", lambda p: F.concat(p["opening"], p["text"], F.lit(END)))).alias("text"),
                    F.size(F.filter("pieces", lambda p: ~p["new"])).alias("repeated"), loss.alias("loss")))


def read_turns(windows: DataFrame) -> DataFrame:
    """``conv_id, block, window, turns, targets, n_chars``, read from the windows' texts.

    ``turns`` has the new turns as role, line end and text, and ``targets`` the texts under the loss, both without escapes.
    """
    parts = F.split("text", r"<\|im_end\|>\n")
    new = F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated"))
    turns = F.transform(new, lambda t: unescaped(F.substr(t, F.lit(len(START) + 1))))
    targets = F.transform("loss", lambda s: unescaped(F.substr(F.col("text"), s["start"] + 1, s["length"])))
    return windows.select("conv_id", "block", "window", turns.alias("turns"), targets.alias("targets"), F.length("text").cast("long").alias("n_chars"))
