"""Conversations as training text, with typed content parts, attachments and a loss mask.

A turn's content is a list of parts: text, images, audio and documents. A visitor has one method per
kind of part and turns each into what stands in the text: texts are escaped, attachments become a
placeholder such as ``<|image|>``. References of attachments, their places and the number of tokens
that a placeholder expands to are recorded beside the text, in order.

A turn is written as ``<|im_start|>role``, a line break, the content, ``<|im_end|>`` and a line
break. Every control string starts with ``<|``. Where a text holds these two characters, a backslash
goes between them (and one more where backslashes stand there already), so texts cannot pose as
control strings and :func:`read_conversations` restores them exactly.

Everything here is an expression on DataFrame columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, NEXT_PART = "<|im_start|>", "<|im_end|>\n", "<|part|>"

#: A content part. Only text parts have ``text``; ``ref`` says where an attachment is stored.
PART = "struct<kind string, text string, ref string, width int, height int, seconds double, pages int>"

_MARKS = r"<\|(?:part|image|audio|document|attachment)\|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_name(role: Column) -> Column:
    """A role on one line."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_of(name: Column) -> Column:
    parts = F.split(unescaped(name), r"\\\\")  # pairs of backslashes, from the left
    return F.array_join(F.transform(parts, lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")


def text_part(text: Column) -> Column:
    """A content list of one text."""
    return F.array(F.named_struct(F.lit("kind"), F.lit("text"), F.lit("text"), text).cast("struct<kind:string,text:string>"))


@dataclass(frozen=True)
class PartVisitor:
    """What each kind of part becomes, and how many tokens a model spends on an attachment."""

    image_patch: int = 28
    audio_tokens_a_second: float = 25.0
    tokens_a_page: int = 1024

    def text(self, part: Column, has: set[str]) -> tuple[Column, Column]:
        return escaped(F.coalesce(part["text"], F.lit(""))), F.lit(0)

    def image(self, part: Column, has: set[str]) -> tuple[Column, Column]:
        across, down = (self._size(part, side, has) for side in ("width", "height"))
        return F.lit("<|image|>"), F.ceil(across / self.image_patch) * F.ceil(down / self.image_patch)

    def audio(self, part: Column, has: set[str]) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(self._size(part, "seconds", has) * self.audio_tokens_a_second)

    def document(self, part: Column, has: set[str]) -> tuple[Column, Column]:
        return F.lit("<|document|>"), self._size(part, "pages", has) * self.tokens_a_page

    def attachment(self, part: Column, has: set[str]) -> tuple[Column, Column]:
        """Any other kind: one placeholder, one token."""
        return F.lit("<|attachment|>"), F.lit(1)

    @staticmethod
    def _size(part: Column, name: str, has: set[str]) -> Column:
        """A measure of the part, one where it is missing."""
        return F.greatest(F.coalesce(part[name], F.lit(1)), F.lit(1)) if name in has else F.lit(1)

    def visit(self, part: Column, has: set[str]) -> Column:
        """``shown`` (text or placeholder) and ``tokens`` of a part of any kind; null kinds are texts."""
        kind = F.coalesce(part["kind"], F.lit("text"))
        shown, tokens = self.attachment(part, has)
        for name in ("text", "image", "audio", "document"):
            this, n = getattr(self, name)(part, has)
            shown, tokens = F.when(kind == name, this).otherwise(shown), F.when(kind == name, n).otherwise(tokens)
        ref = part["ref"] if "ref" in has else F.lit(None).cast("string")
        return F.struct(shown.alias("shown"), kind.alias("kind"), ref.alias("ref"), tokens.cast("long").alias("tokens"))


def format_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    visitor: PartVisitor = PartVisitor(),
) -> DataFrame:
    """One row per conversation: ``id``, ``formatted``, ``loss_spans``, ``attachments``.

    ``text_column`` holds a string or a list of content parts (any fields of :data:`PART`, at least
    ``kind`` and ``text``). ``loss_spans`` (start, length) mark the texts of turns by ``assistant``
    within ``formatted``, without markers and placeholders. ``attachments`` (kind, ref, start, tokens)
    are in reading order. Positions count code points from 0.

    Turns are ordered by ``turn_column``, nulls first, equal ones by role and content; repeated rows
    are turns of their own. Null roles, texts and lists are empty. Rows with a null id form one
    conversation. Other columns are not read.
    """
    content = F.col(text_column)
    kind = turns.select(content).schema[0].dataType
    has = set(kind.elementType.names) if kind.typeName() == "array" else {"kind", "text"}
    parts = F.coalesce(content, F.array()) if kind.typeName() == "array" else text_part(content)
    rows = turns.select(
        F.col(id_column).alias("id"),
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.transform(parts, lambda part: visitor.visit(part, has)).alias("parts"),
    )
    # Neighbouring texts are kept apart, or their ends could meet in a control string.
    apart = F.transform(
        "parts",
        lambda part, i: F.when(
            (part["kind"] == "text") & (i > 0) & (F.get("parts", i - 1)["kind"] == "text"), F.lit(NEXT_PART)
        ).otherwise(F.lit("")),
    )
    rows = rows.withColumn("apart", apart).withColumn("head", F.concat(F.lit(START), _role_name(F.col("role")), F.lit("\n")))
    shown = F.array_join(F.zip_with("apart", "parts", lambda a, part: F.concat(a, part["shown"])), "")
    rows = rows.withColumn("piece", F.concat("head", shown, F.lit(END)))

    in_order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "role", "piece")
    before = F.sum(F.length("piece").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("place", F.row_number().over(in_order)).withColumn(
        "start", F.coalesce(before, F.lit(0)) + F.length("head")
    )

    def start_of(part: Column, i: Column) -> Column:
        earlier = F.aggregate(
            F.sequence(F.lit(0), i - 1),
            F.lit(0).cast("long"),
            lambda total, k: total + F.length(F.get("apart", k)) + F.length(F.get("parts", k)["shown"]),
        )
        return F.col("start") + F.when(i > 0, earlier).otherwise(0) + F.length(F.get("apart", i))

    placed = F.transform(
        "parts",
        lambda part, i: F.struct(
            part["kind"].alias("kind"),
            part["ref"].alias("ref"),
            start_of(part, i).alias("start"),
            F.length(part["shown"]).cast("long").alias("length"),
            part["tokens"].alias("tokens"),
        ),
    )
    rows = rows.withColumn("placed", placed)
    answers = F.filter("placed", lambda p: (p["kind"] == "text") & (F.col("role") == "assistant") & (p["length"] > 0))
    others = F.filter("placed", lambda p: p["kind"] != "text")
    whole = F.struct(
        "place",
        "piece",
        F.transform(answers, lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("spans"),
        F.transform(others, lambda p: p.dropFields("length")).alias("others"),
    )
    return (
        rows.groupBy("id")
        .agg(F.array_sort(F.collect_list(whole)).alias("turns"))
        .select(
            "id",
            F.array_join("turns.piece", "").alias("formatted"),
            F.flatten("turns.spans").alias("loss_spans"),
            F.flatten("turns.others").alias("attachments"),
        )
    )


def plain_text(content: Column) -> Column:
    """A turn's formatted content as its original text, without placeholders."""
    return F.array_join(F.transform(F.split(content, _MARKS), unescaped), "")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Adds what the formatted text says: ``turns`` (role, text) and ``loss_text``.

    ``loss_text`` is all text under the loss mask, as it was before escaping, end to end.
    """
    def turn(piece: Column) -> Column:
        name = F.substring_index(piece, "\n", 1)
        content = piece.substr(F.length(name) + 2, F.length(piece) - F.length(name) - 1 - len(END))
        return F.struct(_role_of(name).alias("role"), plain_text(content).alias("text"))

    pieces = F.split("formatted", r"<\|im_start\|>")
    under_mask = F.transform(
        "loss_spans", lambda s: unescaped(F.col("formatted").substr((s["start"] + 1).cast("int"), s["length"].cast("int")))
    )
    return formatted.withColumns(
        {"turns": F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn), "loss_text": F.array_join(under_mask, "")}
    )
