"""Chat training examples: one for every assistant turn, with all turns before it as context.

An example is one text.  Each turn is written as ``<|im_start|>role``, a line break, its
text, ``<|im_end|>`` and a line break.  Wherever a text itself holds ``<|``, a backslash is
put between the two characters (one more if some are there already), so a text can't open or
close a turn and can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escaped_role(role: Column) -> Column:
    """A role must stay on its line, so a line break in one is written as ``%0A``."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def training_examples(turns: DataFrame) -> DataFrame:
    """Rows ``conv_id``, ``example`` (from 0), ``text``, ``loss_start`` and ``loss_length``.

    ``text`` ends with the reply to learn; the mask covers that reply alone, as a position
    from 1 and a length in characters.  Turns after the last reply, or a conversation without
    one, make one more example, with nothing to learn (length 0), so no turn is lost.

    Turns are taken in the order of ``turn``; equal ones in the order of role and text, all
    kept.  A null role or text counts as empty, and rows with a null conv_id are one
    conversation.  Only ``conv_id``, ``turn``, ``role`` and ``text`` are read.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn", role.alias("role"), text.alias("text"),
        F.concat(F.lit(START), _escaped_role(role), F.lit("\n"), escaped(text), F.lit(END)).alias("written"),
        F.char_length(escaped(text)).alias("length"),
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    last = F.size("turns")
    stops = F.filter(F.sequence(F.lit(1), last), lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == last))
    examples = whole.select("conv_id", "turns", F.posexplode(stops).alias("example", "stop"))
    target = F.element_at("turns", F.col("stop"))
    length = F.when(target["role"] == "assistant", target["length"]).otherwise(0)
    written = F.array_join(F.slice("turns.written", F.lit(1), F.col("stop")), "")
    return examples.select("conv_id", "example", written.alias("text"), length.alias("loss_length")).select(
        "conv_id", "example", "text",
        (F.char_length("text") - len(END) - F.col("loss_length") + 1).alias("loss_start"), "loss_length",
    )


def read_turns(text: Column) -> Column:
    """The turns written in an example's text, as an array of ``role`` and ``text``."""
    parts = F.split(text, r"<\|im_end\|>\n")
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(parts, _read_turn)


def _read_turn(part: Column) -> Column:
    body = F.substr(part, F.lit(len(START) + 1))
    return F.struct(
        _unescaped_role(F.substring_index(body, "\n", 1)).alias("role"),
        unescaped(F.substr(body, F.position(F.lit("\n"), body) + 1)).alias("text"),
    )


def digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their texts and masks.

    ``n_turns`` and ``turns_sha256`` cover every turn (role, line break, text, line break),
    ``loss_chars`` and ``loss_sha256`` all replies to learn, and ``formatted_chars`` the
    examples as written.
    """
    reply = unescaped(F.substr("text", F.col("loss_start"), F.col("loss_length")))
    by_conversation = examples.withColumn("reply", reply).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"),
        F.sum(F.char_length("text")).cast("bigint").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return by_conversation.select(
        "conv_id", read_turns(F.col("whole")).alias("turns"), F.array_join("replies.reply", "").alias("learnt"), "formatted_chars"
    ).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars",
    )
