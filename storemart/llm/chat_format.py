"""Turn conversations with typed content parts into training text with a loss mask."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|body|>", "<|end|>"

#: Strings that this template or common chat models read as control tokens. Inside texts they are escaped.
OPENERS = "<["
CONTROL_TAILS = (r"\|", "s>", "/s>", r"INST\]", r"/INST\]", "<SYS>>", "</SYS>>")

#: Content parts of a turn: text in `text`, anything else by reference.
PARTS = "array<struct<kind:string,text:string,ref:string,tokens:int>>"

#: Tokens that an attachment expands to when its part doesn't say.
EXPANSION = {"image": 576, "audio": 750, "document": 2048}


def escape(text: Column) -> Column:
    """Put one backslash after the first character of every control string, escaped ones included."""
    return F.regexp_replace(text, rf"(?<=[{OPENERS[0]}\{OPENERS[1]}])(\\*)(?={'|'.join(CONTROL_TAILS)})", r"\\$1")


def unescape(text: Column) -> Column:
    """Take one backslash away where `escape` added it."""
    return F.regexp_replace(text, rf"(?<=[{OPENERS[0]}\{OPENERS[1]}])\\(\\*)(?={'|'.join(CONTROL_TAILS)})", "$1")


def _visited(piece: Column, kind: Column, ref: Column, tokens: Column) -> Column:
    return F.struct(piece.alias("piece"), kind.alias("kind"), ref.alias("ref"), tokens.cast("long").alias("tokens"))


def visit_text(part: Column) -> Column:
    nothing = F.lit(None).cast("string")
    return _visited(F.coalesce(part["text"], F.lit("")), nothing, nothing, F.lit(0))


def visit_attachment(kind: str, expansion: int) -> Callable[[Column], Column]:
    return lambda part: _visited(F.lit(f"<|{kind}|>"), F.lit(kind), part["ref"], F.coalesce(part["tokens"], F.lit(expansion)))


def visitors(expansion: Mapping[str, int] = EXPANSION) -> dict[str, Callable[[Column], Column]]:
    """How each kind of part is written; attachments become placeholders."""
    return {"text": visit_text} | {kind: visit_attachment(kind, tokens) for kind, tokens in expansion.items()}


def flatten_parts(parts: Column, visit: Mapping[str, Callable[[Column], Column]]) -> Column:
    """Visit the parts in order; a part of an unknown kind is written as its text."""
    def dispatch(part: Column) -> Column:
        found = visit["text"](part)
        for kind, visitor in visit.items():
            if kind != "text":
                found = F.when(part["kind"] == kind, visitor(part)).otherwise(found)
        return found

    return F.transform(F.coalesce(parts, F.array().cast(PARTS)), dispatch)


def joined_pieces(visited: Column) -> Column:
    """The content of a turn: neighbouring texts are escaped as one, so no control string can be put together from parts."""
    def add(state: Column, part: Column) -> Column:
        attached = part["kind"].isNotNull()
        return F.struct(
            F.when(attached, F.concat(state["done"], escape(state["open"]), part["piece"])).otherwise(state["done"]).alias("done"),
            F.when(attached, F.lit("")).otherwise(F.concat(state["open"], part["piece"])).alias("open"),
        )

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(visited, start, add, lambda state: F.concat(state["done"], escape(state["open"])))


def text_parts(text: Column) -> Column:
    """A plain text turn as its single content part."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), nothing.cast("string").alias("ref"), nothing.cast("int").alias("tokens")))


def format_chats(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
    parts_column: str = "parts", learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its training text in segments that say whether they count in the loss.

    A turn is written as start mark, role, body mark, content, end mark. The
    content of `learned_role` counts in the loss. Placeholders mark where
    attachments stand; `attachments` lists them in order with their kind,
    reference and expanded token count.

    Returns the id column, `segments` (text, loss), `attachments` and
    `attachment_tokens`. `formatted_text` joins the segments. Turns are
    ordered by `turn_column`, null last; ties by role, then content. Repeated
    rows are turns of their own. A null role is written as an empty one, a
    null text or no parts as empty content. Other columns are ignored. A
    conversation is one training example, so its text is gathered in one row.
    """
    role = F.coalesce(F.col(role_column), F.lit(""))
    written = turns.select(
        F.col(id_column), F.col(turn_column).isNull().alias("late"), F.col(turn_column).alias("turn"), role.alias("role"),
        flatten_parts(F.col(parts_column), visitors()).alias("visited"),
    ).select(id_column, F.struct(
        "late", "turn", "role", joined_pieces(F.col("visited")).alias("content"),
        F.filter("visited", lambda part: part["kind"].isNotNull()).alias("attached"),
    ).alias("turn"))

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            segment(F.concat(F.lit(START), escape(turn["role"]), F.lit(BODY)), F.lit(False)),
            segment(turn["content"], turn["role"] == learned_role),
            segment(F.lit(END), F.lit(False)),
        )

    attached = F.flatten(F.transform("turns", lambda turn: turn["attached"]))
    return written.groupBy(id_column).agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        id_column,
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.transform(attached, lambda part: F.struct(part["kind"], part["ref"], part["tokens"])).alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda total, part: total + part["tokens"]).alias("attachment_tokens"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text that counts in the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda segment: segment["loss"]), lambda segment: unescape(segment["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation; attachments read as their placeholders."""
    turns = F.filter(F.split(formatted, START.replace("|", r"\|")), lambda _, place: place > 0)

    def read(turn: Column) -> Column:
        halves = F.split(turn, BODY.replace("|", r"\|"))
        return F.struct(unescape(halves[0]).alias("role"), unescape(F.substring(halves[1], F.lit(1), F.length(halves[1]) - len(END))).alias("text"))

    return F.transform(turns, read)
