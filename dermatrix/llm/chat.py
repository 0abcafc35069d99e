"""Render conversations as training text with a template that can be read back.

    <|im_start|>ROLE
    TEXT<|im_end|>

A turn's text or role may itself hold control strings. The template is therefore
checked by a round trip: each turn is rendered, parsed again and compared with
its source, and a turn that comes back changed is escaped. Escaping puts one
backslash more between "<" and "|"; reading back takes one away. So no escaped
text holds "<|", and the parser can split at control strings alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """As escape; a line break, which would end the role, becomes backslash n."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of rendered text: an array of (role, text), unescaped."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda p: p != "")
    turns = F.transform(
        parts,
        lambda p: F.struct(
            F.substring_index(p, "\n", 1).alias("role"),
            F.substr(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(END) - 1).alias("text"),
        ),
    )
    return F.transform(turns, lambda t: F.struct(_unescape_role(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation of conversations(conv_id, turn, role, text), with its turns in order.

    Null text or role reads as empty. Rows that repeat a turn are all kept,
    ordered by role and text; a null turn comes first. Rows with a null conv_id
    form one conversation. Other columns are ignored.

    Returns conv_id, formatted (the rendered text) and loss_spans, an array of
    (start, length) in characters of formatted that covers the assistants' texts. A turn that
    can't be read back stops the job.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    source = F.array(F.struct("role", "text"))
    turns = turns.withColumn("as_is", (parse_turns(plain) == source) & ~F.contains(F.concat("role", F.lit("\n"), "text"), F.lit("<|")))
    turns = turns.withColumn("role_out", F.when(F.col("as_is"), F.col("role")).otherwise(_escape_role(F.col("role"))))
    turns = turns.withColumn("text_out", F.when(F.col("as_is"), F.col("text")).otherwise(escape(F.col("text"))))
    turns = turns.withColumn("rendered", _render(F.col("role_out"), F.col("text_out")))
    same = F.col("as_is") | (parse_turns(F.col("rendered")) == source)
    turns = turns.withColumn("rendered", F.when(same, F.col("rendered")).otherwise(F.raise_error(F.lit("a turn can't be read back"))))
    item = F.struct(
        "turn",
        "role",
        "text_out",
        "rendered",
        F.length("role_out").alias("role_chars"),
    )
    held = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(item)).alias("turns"))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + len(START) + turn["role_chars"] + 1
        span = F.array(F.struct(start.cast("long").alias("start"), F.length(turn["text_out"]).cast("long").alias("length")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["at"] + F.length(turn["rendered"])).cast("long").alias("at"), spans.alias("spans"))

    return held.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"),
        F.aggregate("turns", begin, add)["spans"].alias("loss_spans"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of rendered conversations, read back from formatted and loss_spans alone."""
    turns = parse_turns(F.col("formatted"))
    trained = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = formatted.select("conv_id", turns.alias("turns"), F.array_join(trained, "").alias("trained"), F.length("formatted").cast("long").alias("formatted_chars"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
