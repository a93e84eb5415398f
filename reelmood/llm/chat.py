"""Format chats with typed content parts into one training text per conversation.

A message holds an ordered list of parts (text, image, audio, document). Each
part is rendered in turn: text is escaped, every other part becomes a
placeholder, and its reference and the number of tokens that the model will put
in its place are recorded. A loss mask marks what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, END, BREAK = "<|start|>", "<|message|>", "<|end|>", "<|break|>"
PART_TYPE = "array<struct<type:string,text:string,ref:string,units:bigint>>"
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
#: Strings that chat tokenizers treat as control tokens, with any number of escaping backslashes inside.
_FIRST, _REST = r"([<\[])", r"(\|[a-z_]+\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings in user text by one backslash after their first character."""
    return F.regexp_replace(text, rf"{_FIRST}(\\*){_REST}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    return F.regexp_replace(text, rf"{_FIRST}\\(\\*){_REST}", "$1$2$3")


def text_parts(text: Column) -> Column:
    """A message of plain text as a list of one part; a null text is empty."""
    part = F.struct(
        F.lit("text").alias("type"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("bigint").alias("units"),
    )
    return F.array(part).cast(PART_TYPE)


def _is_text(part: Column) -> Column:
    return ~F.coalesce(part["type"], F.lit("text")).isin(*TOKENS_PER_UNIT)


def _content(parts: Column) -> Column:
    """Parts in order; neighbouring texts are kept apart, so that they can't form a control string together."""

    def render(part: Column, i: Column) -> Column:
        text = escape(F.coalesce(part["text"], F.lit("")))
        after_text = (i > 0) & _is_text(F.get(parts, i - 1))
        return F.when(_is_text(part), F.concat(F.when(after_text, BREAK).otherwise(""), text)).otherwise(
            F.concat(F.lit("<|"), part["type"], F.lit("|>"))
        )

    return F.array_join(F.transform(parts, render), "")


def _attachments(parts: Column, turn: Column) -> Column:
    per_unit = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])

    def record(part: Column) -> Column:
        tokens = F.coalesce(part["units"], F.lit(1)) * F.element_at(per_unit, part["type"])
        return F.struct(turn.alias("turn"), part["type"].alias("type"), part["ref"].alias("ref"), tokens.alias("tokens"))

    return F.transform(F.filter(parts, lambda part: ~_is_text(part)), record)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of messages (conv_id, turn, role, parts).

    Returns conv_id, formatted, loss_spans (start and length in code points of
    each assistant message), attachments (turn, type, ref, tokens, in order) and
    attachment_tokens. Messages go by turn (null first), then role and content;
    repeated rows stay. A null role is an empty one, and null parts are none. A
    part of an unknown type counts as text. A conversation's messages meet in
    one task, as they make up one output text.
    """
    parts = F.coalesce("parts", F.array().cast(PART_TYPE))
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(MESSAGE))
    rendered = messages.select(
        "conv_id",
        "turn",
        (F.coalesce("role", F.lit("")) == "assistant").alias("learned"),
        head.alias("head"),
        _content(parts).alias("content"),
        _attachments(parts, F.col("turn").cast("bigint")).alias("attached"),
    )
    whole = F.length("head") + F.length("content") + len(END)
    before = Window.partitionBy("conv_id").orderBy("turn", "head", "content").rowsBetween(Window.unboundedPreceding, -1)
    placed = rendered.withColumn("at", F.coalesce(F.sum(whole).over(before), F.lit(0)))
    turns = F.array_sort(F.collect_list(F.struct("at", "head", "content", "learned", "attached")))
    span = lambda t: F.struct((t["at"] + F.length(t["head"])).alias("start"), F.length(t["content"]).alias("length"))
    return (
        placed.groupBy("conv_id")
        .agg(turns.alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(END))), "").alias("formatted"),
            F.transform(F.filter("turns", lambda t: t["learned"]), span).alias("loss_spans"),
            F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"),
        )
        .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda s, a: s + a["tokens"]))
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs that a formatted conversation holds, unescaped; attachments stay as placeholders."""

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, MESSAGE, 1)
        body = F.substr(turn, F.length(role) + len(MESSAGE) + 1, F.length(turn) - F.length(role) - len(MESSAGE) - len(END))
        return F.struct(unescape(role).alias("role"), unescape(F.replace(body, F.lit(BREAK), F.lit(""))).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|start\|>"), lambda _, i: i > 0), read)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text messages (conv_id, turn, role, text) and report what each output reads back as.

    The digests let two runs or two corpora be compared without moving the texts.
    """
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    masked = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"])))
    read = formatted.select(
        "conv_id", "formatted", "attachment_tokens", read_turns(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss")
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "attachment_tokens",
    )
