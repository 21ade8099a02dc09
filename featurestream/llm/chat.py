"""Chat conversations as training examples, one for each assistant turn.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply is trainable. A template marks where turns begin
and end. Texts may hold the template's own control strings; each of these gets
one backslash after its opening bracket, and so does each that has backslashes
there already. Taking one away again restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"\\*/?(?:INST|ROLE|TEXT|s)[\]>]"
#: A formatted turn: a user's, an assistant's, or one of any other role.
_TURN = r"(?s)\[INST\] (.*?) \[/INST\]|<s>(.*?)</s>|\[ROLE\](.*?)\[TEXT\](.*?)\[/TEXT\]"
_REPLY_OPENS = "<s>"


def escape(text: Column) -> Column:
    """The text with its control strings marked as text."""
    return F.regexp_replace(text, rf"([<\[])({_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\({_CONTROL})", "$1$2")


def format_turn(role: Column, text: Column) -> Column:
    """One turn between its marks."""
    text = escape(text)
    return (
        F.when(role == "user", F.concat(F.lit("[INST] "), text, F.lit(" [/INST]")))
        .when(role == "assistant", F.concat(F.lit(_REPLY_OPENS), text, F.lit("</s>")))
        .otherwise(F.concat(F.lit("[ROLE]"), escape(role), F.lit("[TEXT]"), text, F.lit("[/TEXT]")))
    )


def expand(turns: DataFrame) -> DataFrame:
    """(conv_id, last_turn, text, loss_start, loss_length) from (conv_id, turn, role, text).

    ``text`` holds the conversation up to its ``last_turn``-th turn, and the
    loss mask covers ``loss_length`` characters from ``loss_start`` (from 0):
    the last turn's text. A conversation that does not end with a reply has one
    more row for the turns after the last one, with an empty mask. Turns are
    ordered by ``turn``, null last; rows that tie, by role and text. Null roles
    and texts are empty. A repeated row is a turn of its own.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    one = F.struct(
        F.col("turn").isNull().alias("last"), "turn", role.alias("role"), text.alias("text"),
        format_turn(role, text).alias("marked"),
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(one)).alias("turns"))
    each = whole.select("conv_id", "turns", F.posexplode("turns").alias("place", "turn"))
    reply = F.col("turn.role") == "assistant"
    upto = F.slice("turns", 1, F.col("place") + 1)
    length = F.length("turn.marked")
    inner = F.when(reply, length - len(_REPLY_OPENS) - len("</s>")).otherwise(0)
    return (
        each.where(reply | (F.col("place") + 1 == F.size("turns")))
        .withColumn("text", F.array_join(F.transform(upto, lambda t: t["marked"]), ""))
        .select(
            "conv_id",
            (F.col("place") + 1).alias("last_turn"),
            "text",
            (F.length("text") - F.when(reply, inner + len("</s>")).otherwise(0)).alias("loss_start"),
            inner.alias("loss_length"),
        )
    )


def read_turns(text: Column) -> Column:
    """The (role, text) pairs of a formatted conversation, unescaped."""
    parts = F.arrays_zip(*(F.regexp_extract_all(text, F.lit(_TURN), F.lit(n)).alias(f"p{n}") for n in range(5)))

    def turn(p: Column) -> Column:
        user, reply = p["p0"].startswith("[INST]"), p["p0"].startswith(_REPLY_OPENS)
        role = F.when(user, F.lit("user")).when(reply, F.lit("assistant")).otherwise(unescape(p["p3"]))
        said = F.when(user, p["p1"]).when(reply, p["p2"]).otherwise(p["p4"])
        return F.struct(role.alias("role"), unescape(said).alias("text"))

    return F.transform(parts, turn)


def summarise(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts and masks.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars):
    the turns' hash is over role and text, each followed by a line feed; the
    loss columns are over all trainable text in order.
    """
    trained = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "last_turn").alias("text"),
        F.array_sort(F.collect_list(F.struct("last_turn", trained.alias("trained")))).alias("trained"),
    )
    loss = F.array_join(F.transform("trained", lambda t: t["trained"]), "")
    read = whole.select("conv_id", "text", read_turns(F.col("text")).alias("turns"), loss.alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
