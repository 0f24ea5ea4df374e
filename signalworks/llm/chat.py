"""Conversations as training texts of bounded length, with the parts to learn from marked.

A conversation is cut between turns into windows.  Prefix sums of the turns' tokens tell each
turn's window, so no window waits for the one before it.  Every window starts with the system
turn and the last few turns before it, up to a number of tokens; these are repeated only for
context, and the loss mask covers each assistant turn once, in the window where it is new.

A window never has more tokens than its budget.  Turn sizes come from a column of token counts, if
there is one.  Without it, every byte is taken for a token: a tokenizer that falls back to bytes
makes no more than that, but full windows then hold fewer tokens than the budget allows.

Turns are marked by control strings.  Where a text itself holds such a string, or one that
common chat models use, a backslash is put inside it, which ``unguarded`` takes out again.

Defined cases: a NULL text or role counts as empty; turns of equal number are ordered by role
and text, and repeated rows are separate turns; a turn longer than a window has one to itself;
an empty table gives an empty result; other columns are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 4096
HISTORY = 1024
MARK_TOKENS = 3  # a turn's control strings, one token each
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows the first character of a control string.
CONTROL_TAIL = r"(?=\||/?s>|/?INST\]|</?SYS>)"


def guarded(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2")


def unguarded(text: Column) -> Column:
    """The text that ``guarded`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, "$1$2")


def most_tokens(text: Column) -> Column:
    """An upper bound of the tokens of a text as it is written into a window."""
    return F.octet_length(guarded(text))


def _marked(turn: Column) -> Column:
    return F.concat(F.lit(TURN), guarded(turn["role"]), F.lit(TEXT), guarded(turn["text"]), F.lit(END))


def _loss_spans(turns: Column, repeated: Column) -> Column:
    """Character ranges of the assistant texts that are new in a window."""
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("turn"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(F.concat(F.lit(TURN), guarded(turn["role"]), F.lit(TEXT)))
        end = begin + F.length(guarded(turn["text"]))
        target = (turn["role"] == "assistant") & (done["turn"] >= repeated)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(target, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + len(END)).alias("at"), (done["turn"] + 1).alias("turn"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])


def chat_windows(
    conversations: DataFrame,
    budget: int = BUDGET,
    history: int = HISTORY,
    tokens_col: str | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``(conv_id, window, text, loss_spans, repeated)``: the training texts of each conversation.

    ``repeated`` is the number of turns at the start of ``text`` that an earlier window has.
    ``tokens_col`` names a column with the number of tokens of each ``guarded`` text.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    size = most_tokens(text) if tokens_col is None else F.coalesce(F.col(tokens_col), most_tokens(text))
    size = (size + most_tokens(role) + MARK_TOKENS).cast("long").alias("size")
    turns = conversations.select(F.col(id_col).alias("id"), F.col(turn_col).alias("number"), role.alias("role"), text.alias("text"), size)
    talk = Window.partitionBy("id")
    ordered = talk.orderBy("number", "role", "text")
    turns = turns.withColumn("place", F.row_number().over(ordered))
    turns = turns.withColumn("after", F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # A system turn that others follow stands at the head of every window.
    leads = (F.col("place") == 1) & (F.col("role") == "system") & (F.count(F.lit(1)).over(talk) > 1)
    turns = turns.withColumn("leads", leads).withColumn("turn", F.struct("place", "role", "text"))
    lead_size = F.max(F.when(F.col("leads"), F.col("size")).otherwise(0)).over(talk)
    turns = turns.withColumn("begin", F.col("after") - F.col("size") - lead_size)
    room = F.greatest(F.lit(budget - history) - lead_size, F.lit(1))

    # Turns are laid end to end over cells of ``room`` tokens.  A turn that crosses into the
    # next cell is a window of its own, the others of a cell are one together.
    cell = F.floor(F.col("begin") / room)
    crossing = F.floor((F.col("begin") + F.col("size") - 1) / room) > cell
    turns = turns.withColumn("window", 2 * cell + crossing.cast("int"))
    heard = talk.orderBy("begin").rangeBetween(-history, -1)
    turns = turns.withColumn("heard", F.collect_list(F.when(~F.col("leads"), F.col("turn"))).over(heard))
    turns = turns.withColumn("lead", F.max(F.when(F.col("leads"), F.col("turn"))).over(talk))

    windows = turns.filter(~F.col("leads")).groupBy("id", "window")
    windows = windows.agg(F.sort_array(F.collect_list("turn")).alias("new"), F.min_by("heard", "place").alias("heard"), F.first("lead").alias("lead"))
    first = F.min("window").over(talk) == F.col("window")
    context = F.concat(F.array_compact(F.array("lead")), F.sort_array("heard"))
    windows = windows.withColumn("repeated", F.when(first, 0).otherwise(F.size(context))).withColumn("turns", F.concat(context, "new"))
    return windows.select(
        F.col("id").alias(id_col),
        F.row_number().over(talk.orderBy("window")).alias("window"),
        F.array_join(F.transform("turns", _marked), "").alias("text"),
        _loss_spans(F.col("turns"), F.col("repeated")).alias("loss_spans"),
        "repeated",
    )


def read_windows(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Windows back to conversations: ``turns`` (role and text), ``targets`` (the texts under the loss mask) and ``chars``."""
    found = [F.regexp_extract_all("text", F.lit(r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>"), k) for k in (1, 2)]
    turns = F.zip_with(*found, lambda role, text: F.struct(unguarded(role).alias("role"), unguarded(text).alias("text")))
    new = F.slice(turns, F.col("repeated") + 1, F.greatest(F.size(turns) - F.col("repeated"), F.lit(0)))
    targets = F.transform("loss_spans", lambda s: unguarded(F.substr("text", s["start"] + 1, s["end"] - s["start"])))
    part = F.struct("window", new.alias("turns"), targets.alias("targets"))
    parts = windows.groupBy(id_col).agg(F.sort_array(F.collect_list(part)).alias("parts"), F.sum(F.length("text")).alias("chars"))
    return parts.select(id_col, F.flatten("parts.turns").alias("turns"), F.flatten("parts.targets").alias("targets"), "chars")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the result back, and give each one's sizes and digests."""
    read = read_windows(chat_windows(conversations))
    learnt = F.array_join("targets", "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
