"""Chat formatting: conversations as one training text each, with a mask for the loss.

    ### user: first message</turn>
    ### assistant: an answer</turn>and its second part</turn>

Neighbouring turns of one role share a header, and each turn keeps its end mark. A back
slash escapes the control strings inside messages, so the text can be read back without loss.
Everything here is a Spark expression over one array per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, END = "### ", "</turn>"
# A back slash first, so that later replacements can add some; reading back goes the other way.
ESCAPES = [("\\", "\\b"), ("###", "\\h"), (END, "\\t"), (":", "\\c")]


def escape(text: Column, in_header: bool = False) -> Column:
    """The text without any control string; colons matter in headers only."""
    for plain, code in ESCAPES if in_header else ESCAPES[:-1]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_chats(messages: DataFrame, trained_role: str = "assistant", conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` are the formatted text in pieces (text, trained); those of ``trained_role``'s messages
    are marked for the loss, their headers and end marks are not. Turns go by number, those
    without one first, and equal numbers by role and text, so repeated rows stay as repeated
    turns. Null texts and roles count as empty. Rows with a null conversation id form one
    conversation. Other columns are ignored.
    """
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    chats = messages.groupBy(F.col(conversation).alias("conv_id")).agg(F.sort_array(F.collect_list(one)).alias("turns"))
    # Where the role changes a block begins; a block's turns are aggregated under its header.
    begins = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", F.greatest(i - 2, F.lit(0)))["role"]))
    chats = chats.withColumn("begins", begins)
    ends = F.concat(F.slice("begins", 2, F.size("begins")), F.array(F.size("turns") + 1))
    blocks = F.transform(F.arrays_zip(F.col("begins").alias("low"), ends.alias("high")), lambda b: F.slice("turns", b["low"], b["high"] - b["low"]))

    def segment(text: Column, trained: Column | bool) -> Column:
        return F.struct(text.alias("text"), (F.lit(trained) if isinstance(trained, bool) else trained).alias("trained"))

    def block(turns: Column) -> Column:
        speaker = F.get(turns, F.lit(0))["role"]
        header = segment(F.concat(F.lit(HEADER), escape(speaker, True), F.lit(": ")), False)
        said = F.flatten(F.transform(turns, lambda t: F.array(segment(escape(t["text"]), speaker == trained_role), segment(F.lit(END), False))))
        return F.concat(F.array(header), said, F.array(segment(F.lit("\n"), False)))

    chats = chats.select("conv_id", F.flatten(F.transform(blocks, block)).alias("segments"))
    return chats.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    blocks = F.split(formatted, HEADER)

    def turns(block: Column) -> Column:
        speaker = F.substring_index(block, ":", 1)
        said = F.split(F.substr(block, F.char_length(speaker) + 3), END)
        return F.transform(F.slice(said, 1, F.size(said) - 1), lambda t: F.struct(unescape(speaker).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was written, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
