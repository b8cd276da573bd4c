"""Format conversations as training text with a loss mask, and read them back.

A template gives each role its opening and closing mark and whether its text counts for
the loss.  A finite-state machine over the roles tells whether the turns are in order.
Control strings inside texts are escaped by a backslash after their first character, so
the marks stay unambiguous and every text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Role: opening mark, closing mark, whether the text counts for the loss.
TEMPLATE = {
    "system": ("<<SYS>>", "<</SYS>>", False),
    "user": ("[INST]", "[/INST]", False),
    "assistant": ("<s>", "</s>", True),
}
# A turn of any other role names it between these marks.
OTHER = ("[ROLE]", "[TEXT]", "[/ROLE]")

# State and role: next state.  Any other pair is an error, which is final.
TURN_ORDER = {
    ("start", "system"): "told", ("start", "user"): "asked", ("told", "user"): "asked",
    ("asked", "assistant"): "answered", ("answered", "user"): "asked",
}
COMPLETE = "answered"

CONTROL = r"(<SYS>>|</SYS>>|s>|/s>|INST\]|/INST\]|ROLE\]|TEXT\]|/ROLE\])"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def _segment(text: Column, loss: Column | bool) -> Column:
    return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))


def _segments(turn: Column) -> Column:
    """Opening mark, escaped text and closing mark of a turn, each with its loss flag."""
    role, text = turn["role"], escape(turn["text"])
    first, middle, last = OTHER
    out = F.array(_segment(F.concat(F.lit(first), escape(role), F.lit(middle)), False), _segment(text, False),
                  _segment(F.lit(last), False))
    for name, (opening, closing, loss) in TEMPLATE.items():
        out = F.when(role == name, F.array(_segment(F.lit(opening), False), _segment(text, loss),
                                           _segment(F.lit(closing), False))).otherwise(out)
    return out


def _next_state(state: Column, turn: Column) -> Column:
    after = F.lit("error")
    for (before, role), then in TURN_ORDER.items():
        after = F.when((state == before) & (turn["role"] == role), F.lit(then)).otherwise(after)
    return after


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, in_order, segments, formatted``: one row per conversation.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by number, then role
    and text where a number repeats; repeated rows stay.  A null role or text counts as
    empty.  ``segments`` holds each piece of text with its loss flag and ``formatted``
    joins them.  ``in_order`` is whether user and assistant alternate, after at most one
    system turn, and the assistant speaks last; other conversations are formatted too.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", (F.aggregate("turns", F.lit("start"), _next_state) == COMPLETE).alias("in_order"),
                    F.flatten(F.transform("turns", _segments)).alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""
    first, middle, last = OTHER
    ends = "|".join(m.replace("[", r"\[").replace("]", r"\]") for m in (*(t[1] for t in TEMPLATE.values()), last))

    def turn(piece: Column) -> Column:
        body = F.regexp_replace(piece, f"(?:{ends})$", "")
        cut = F.instr(body, middle)
        start = len(first) + 1
        out = F.struct(unescape(body.substr(F.lit(start), cut - start)).alias("role"),
                       unescape(body.substr(cut + len(middle), F.length(body))).alias("text"))
        for role, (opening, _, _) in TEMPLATE.items():
            out = F.when(piece.startswith(opening), F.struct(
                F.lit(role).alias("role"),
                unescape(body.substr(F.lit(len(opening) + 1), F.length(body))).alias("text"))).otherwise(out)
        return out

    return F.transform(F.filter(F.split(formatted, f"(?<={ends})"), lambda p: p != ""), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give digests of what was read.

    ``turns_sha256`` covers role, line end, text, line end of each turn, ``loss_sha256``
    the restored text under the loss mask.
    """
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_conversations(turns).withColumn("read", read_turns(F.col("formatted"))).withColumn("loss", loss)
            .select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "in_order"))
