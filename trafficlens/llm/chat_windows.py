"""Conversations as training texts within a token budget, cut between turns.

A running sum of turn lengths cuts a long conversation into stretches; each
becomes a window.  Later windows begin with the system turn and the last turns
before them, as far as these fit the history's share of the budget.  Only the
assistant's turns carry loss, and a repeated one doesn't, so every target
counts once.  All of it is built-in Spark functions.

Lengths are upper bounds of token counts: a trainer cuts off what exceeds its
limit, so a window may be a little short but never too long.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Text without any control string; ``unescape`` gives the original back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def most_tokens(text: Column, tokenizer_file: str, n_words: int = 500) -> Column:
    """At least as many tokens as a byte-level BPE tokenizer makes of ``text``, and fewer than it has bytes.

    The ``n_words`` words that the tokenizer learnt first count as one token
    each.  Elsewhere a token is a byte, but where both pairs in three letters
    can be merged, the three can't all stay apart and count as two.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merges = {tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]}
    space = "\u0120"  # how the vocabulary writes a blank
    words = [" " + w[1:] for w in sorted(model["vocab"], key=model["vocab"].get) if w[0] == space and w[1:].isascii() and w[1:].isalpha()]
    letters = string.ascii_letters

    def followers(first: str) -> str:
        return "".join(b for b in letters if (first, b) in merges)

    pairs = [(a, followers(a)) for a in letters]
    pair = "|".join(f"{a}[{after}]" for a, after in pairs if after)
    after_blank = followers(space)
    triple = rf"(?:(?=\x20[{after_blank}])\x20|(?=(?:{pair}))[a-zA-Z])(?:{pair})" if after_blank else rf"(?=(?:{pair}))[a-zA-Z](?:{pair})"
    parts = F.split(text, r"(?<=\p{L})(?!\p{L})|(?=\x20\p{L})", -1)
    short = F.array_join(F.transform(parts, lambda p: F.when(p.isin(words[:n_words]), ".").otherwise(p)), "")
    return F.octet_length(F.regexp_replace(short, triple, "..")).cast("long")


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512, tokens: Column | None = None,
                         conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per window: conversation, window, text, n_repeated, n_turns and ``loss``, spans of (start, length) in ``text``.

    ``tokens`` is an expression for the length of the column ``piece``, a
    formatted turn, such as ``most_tokens``; by default a byte counts as a
    token, which is never too few.  Turns are repeated only where the whole
    window stays within ``budget``, so one that exceeds it is a single turn
    that is that long itself.

    Rows are ordered by turn, then role and text, and repeated rows are turns
    of their own.  Null texts and roles are empty; a line break in a role
    becomes a space.  Rows without a conversation id form one conversation.
    """
    role = F.translate(F.coalesce(F.col(role_col), F.lit("")), "\n", " ")
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("said"))
    rows = rows.withColumn("body", escape(F.col("said"))).withColumn("head", F.concat(F.lit(START), escape(F.col("role")), F.lit("\n")))
    rows = rows.withColumn("piece", F.concat("head", "body", F.lit(END)))
    rows = rows.withColumn("tokens", (F.octet_length("piece") if tokens is None else tokens).cast("long"))

    order = Window.partitionBy("conv").orderBy("turn", "role", "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("place", F.row_number().over(order))
    system = (F.col("place") == 1) & (F.col("role") == "system")
    free = budget - history
    rows = (rows.withColumn("system", F.first(F.when(system, F.struct("piece", "tokens")), ignorenulls=True).over(so_far))
            .withColumn("end", F.sum(F.when(system, 0).otherwise(F.col("tokens"))).over(so_far))
            .withColumn("characters", F.sum(F.length("piece").cast("long")).over(so_far) - F.length("piece")))
    room = F.greatest(F.lit(free) - F.coalesce("system.tokens", F.lit(0)), F.lit(budget // 8))
    rows = rows.withColumn("begin", F.when(system, 0).otherwise(F.col("end") - F.col("tokens")))
    stretch = F.floor(F.col("begin") / room)
    # A turn that reaches into the next stretch has a window of its own, between the two.
    crosses = ~system & (F.floor((F.col("end") - 1) / room) > stretch)
    # So has a system turn that leaves too little room for others, before all of them.
    alone = system & (F.col("tokens") > free - budget // 8)
    rows = rows.withColumn("window", F.when(alone, -1).otherwise(2 * stretch + crosses.cast("long")))

    recent = Window.partitionBy("conv").orderBy("begin").rangeBetween(-history, -1)
    rows = rows.withColumn("before", F.collect_list(F.when(~system, F.struct("begin", "piece"))).over(recent))
    windows = rows.groupBy("conv", "window").agg(
        F.min_by(F.struct("place", "characters", "begin", "system", "before"), "place").alias("first"),
        F.sum("tokens").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("place", "characters", "piece", "head", "body", "role"))).alias("turns"))
    nothing = F.expr("CAST(array() AS array<string>)")
    left = F.lit(budget) - F.col("tokens")
    system_fits = F.coalesce(F.col("first.system.tokens") <= left, F.lit(False))
    windows = windows.withColumn("left", left - F.when(system_fits, F.col("first.system.tokens")).otherwise(0))
    fitting = F.filter("first.before", lambda t: F.col("first.begin") - t["begin"] <= F.col("left"))
    repeated = F.concat(F.when(system_fits, F.array("first.system.piece")).otherwise(nothing), F.transform(fitting, lambda t: t["piece"]))
    windows = windows.withColumn("repeated", F.when(F.col("first.place") > 1, repeated).otherwise(nothing))
    windows = windows.withColumn("lead", F.array_join("repeated", ""))
    spans = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(
        (F.length("lead") + t["characters"] - F.col("first.characters") + F.length(t["head"])).cast("int").alias("start"),
        F.length(t["body"]).alias("length")))
    return windows.select(F.col("conv").alias(conv_col), "window", F.concat("lead", F.array_join("turns.piece", "")).alias("text"),
                          F.size("repeated").alias("n_repeated"), F.size("turns").alias("n_turns"), spans.alias("loss"))


def read_conversations(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Read formatted windows back: per conversation its turns, each as role, line break, text and line break, and its loss text."""
    pieces = F.split("text", r"<\|im_end\|>\n", -1)
    fresh = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.concat(unescape(F.substring(role, len(START) + 1, 1 << 30)), F.lit("\n"),
                        unescape(piece.substr(F.length(role) + 2, F.length(piece))), F.lit("\n"))

    read = windows.select(
        conv_col, "window", F.size(fresh).alias("n"), F.length("text").alias("characters"), F.array_join(F.transform(fresh, turn), "").alias("turns"),
        F.array_join(F.transform("loss", lambda s: unescape(F.col("text").substr(s["start"] + 1, s["length"]))), "").alias("loss"))
    whole = read.groupBy(conv_col).agg(F.sum("n").alias("n_turns"), F.sum("characters").alias("formatted_chars"),
                                       F.sort_array(F.collect_list(F.struct("window", "turns", "loss"))).alias("w"))
    return whole.select(conv_col, "n_turns", F.array_join("w.turns", "").alias("turns"), F.array_join("w.loss", "").alias("loss"), "formatted_chars")


def conversation_digests(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format conversations, read the result back and return a digest of the turns and of the loss text of each one."""
    read = read_conversations(format_conversations(turns, tokens=most_tokens(F.col("piece"), tokenizer_file)))
    return read.select("conv_id", F.col("n_turns").cast("long").alias("n_turns"), F.sha2("turns", 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("long").alias("formatted_chars"))
