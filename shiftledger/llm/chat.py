"""Chat records of many layouts, formatted for training with a loss mask.

Records arrive as VARIANT values (``parse_json`` of a line, or a struct made
with ``to_variant_object``).  The nested field paths of a record are hashed to
fingerprints, and these select a declarative :class:`Layout` that
says where the turns are.  The turns are then written in one template.
"""

import re
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``turns`` names an array of objects whose fields ``role`` and
    ``text`` are given, or ``parts`` lists ``(field, role)`` pairs in order.
    ``roles`` renames role values.
    """

    name: str
    turns: str | None = None
    role: str | None = None
    text: str | None = None
    parts: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> list[str]:
        """The field paths a record of this layout can have, sorted."""
        if self.turns:
            return sorted([self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"])
        return sorted(field for field, _ in self.parts)

    @property
    def variants(self) -> list[list[str]]:
        """The sets of those paths that make it up: all parts, or the array with any of its two fields."""
        if not self.turns:
            return [self.paths]
        return [[p for p in self.paths if p not in missing] for n in range(3) for missing in combinations(self.paths[1:], n)]


# The first layout that a record fits counts, so those with more fields come first.
LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout(
        "conversations",
        turns="conversations",
        role="from",
        text="value",
        roles=(("human", "user"), ("gpt", "assistant")),
    ),
    Layout("prompt with system", parts=(("system", "system"), ("prompt", "user"), ("response", "assistant"))),
    Layout("prompt", parts=(("prompt", "user"), ("response", "assistant"))),
    Layout("instruction with input", parts=(("instruction", "system"), ("input", "user"), ("output", "assistant"))),
    Layout("instruction", parts=(("instruction", "user"), ("output", "assistant"))),
)

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"

# Strings that common chat templates treat as control text.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

_FIRST = "|".join(sorted({re.escape(c[0]) for c in CONTROL_STRINGS}))
_REST = "|".join(sorted({re.escape(c[1:]) for c in CONTROL_STRINGS}))


def escape(text: Column) -> Column:
    """Break every control string by a backslash after its first character.

    One backslash is added however many are there, so :func:`unescape` always
    gives back the original text.
    """
    return F.regexp_replace(text, rf"({_FIRST})(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"({_FIRST})\\(\\*)({_REST})", "$1$2$3")


def field_paths(record: Column) -> Column:
    """Names of a record's fields, and of the fields of any object in its arrays, as ``a`` and ``a[].b``."""
    entries = F.map_entries(F.try_variant_get(record, "$", "map<string,variant>"))

    def paths(entry):
        items = F.try_variant_get(entry.value, "$", "array<map<string,variant>>")
        inner = F.array_distinct(F.flatten(F.transform(items, F.map_keys)))
        nested = F.transform(inner, lambda k: F.concat(entry.key, F.lit("[]."), k))
        return F.concat(F.array(entry.key), F.coalesce(nested, F.array().cast("array<string>")))

    return F.flatten(F.transform(entries, paths))


def fingerprint(paths: Column, layout: Layout) -> Column:
    """Hash of those of a record's field paths that the layout uses; further fields don't matter."""
    present = F.array_sort(F.array_intersect(paths, F.array(*map(F.lit, layout.paths))))
    return F.xxhash64(F.array_join(present, "\n"))


def _turns(record: Column, layout: Layout) -> Column:
    empty = F.lit("")
    if layout.parts:
        return F.array(
            *(
                F.struct(
                    F.lit(role).alias("role"),
                    F.coalesce(F.try_variant_get(record, f"$['{field}']", "string"), empty).alias("text"),
                )
                for field, role in layout.parts
            )
        )
    items = F.try_variant_get(record, f"$['{layout.turns}']", "array<map<string,variant>>")

    def turn(item):
        value = lambda key: F.coalesce(F.try_variant_get(F.try_element_at(item, F.lit(key)), "$", "string"), empty)
        role = value(layout.role)
        renamed = role
        for old, new in layout.roles:
            renamed = F.when(role == old, F.lit(new)).otherwise(renamed)
        return F.struct(renamed.alias("role"), value(layout.text).alias("text"))

    return F.transform(items, turn)


def canonical_turns(df: DataFrame, record_col: str = "record", layouts=LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (array of role and text), chosen by each record's fingerprints.

    Missing and NULL roles and texts become empty, and an empty array has no
    turns.  A record that is NULL, no object, or of an unknown layout gets NULL
    in both columns.  Of several layouts that fit, the first in ``layouts`` counts.
    """
    seen = df.withColumn("field_paths", field_paths(F.col(record_col)))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in reversed(layouts):
        known = [F.xxhash64(F.lit("\n".join(paths))) for paths in layout.variants]
        matches = fingerprint(F.col("field_paths"), layout).isin(*known)
        name = F.when(matches, F.lit(layout.name)).otherwise(name)
        turns = F.when(matches, _turns(F.col(record_col), layout)).otherwise(turns)
    return seen.withColumns({"layout": name, "turns": turns})


def format_turns(df: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to rows with ``turns``.

    ``loss_spans`` lists start and length, in characters of ``formatted``, of
    the texts of ``trained_role``: the part a training loss counts.
    """
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            (t.role == trained_role).alias("trained"),
            F.concat(F.lit(TURN), escape(t.role), F.lit(BODY)).alias("head"),
            escape(t.text).alias("body"),
        ),
    )
    no_spans = F.array().cast("array<struct<start:bigint,length:bigint>>")

    def advance(state, piece):
        start = state.position + F.length(piece.head)
        length = F.length(piece.body).cast("bigint")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END)).alias("position"),
            F.when(piece.trained, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("position"), no_spans.alias("spans"))
    return (
        df.withColumn("_pieces", pieces)
        .withColumn("formatted", F.array_join(F.transform("_pieces", lambda p: F.concat(p.head, p.body, F.lit(END))), ""))
        .withColumn("loss_spans", F.aggregate("_pieces", start, advance, lambda s: s.spans))
        .drop("_pieces")
    )


def read_turns(formatted: Column) -> Column:
    """The turns written in a formatted text, with their original roles and texts."""
    parts = F.split(formatted, re.escape(TURN))

    def turn(part):
        halves = F.split(part, re.escape(BODY), 2)
        body = F.element_at(halves, 2)
        text = F.substring(body, F.lit(1), F.length(body) - len(END))
        return F.struct(unescape(F.element_at(halves, 1)).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """The original text under the loss mask, nothing added between spans."""
    cut = F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s.start + 1).cast("int"), s.length.cast("int"))))
    return F.array_join(cut, "")


def chat_digests(records: DataFrame, id_col: str = "conv_id", record_col: str = "record") -> DataFrame:
    """Format every record and describe what can be read back from the result.

    Per record: its number of turns, the digest of roles and texts, the length
    and digest of the text under the loss mask, and the formatted length.
    """
    done = format_turns(canonical_turns(records.select(id_col, record_col), record_col))
    line = F.lit("\n")
    return (
        done.withColumn("_read", read_turns(F.col("formatted")))
        .withColumn("_loss", trained_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            id_col,
            F.size("_read").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(F.transform("_read", lambda t: F.concat(t.role, line, t.text, line)), ""), 256).alias("turns_sha256"),
            F.length("_loss").cast("bigint").alias("loss_chars"),
            F.sha2("_loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
            "layout",
        )
    )


def records_from_turns(df: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Gather turns stored as rows into one record of the ``messages`` layout per id.

    Rows are ordered by turn, then role and text; repeated rows stay.  NULL
    roles and texts become empty.
    """
    empty = F.lit("")
    row = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), empty).alias("role"),
        F.coalesce(F.col(text_col), empty).alias("content"),
    )
    messages = F.transform(F.sort_array(F.collect_list(row)), lambda m: F.struct(m.role.alias("role"), m.content.alias("content")))
    return df.groupBy(id_col).agg(messages.alias("messages")).select(
        id_col, "messages", F.expr("to_variant_object(named_struct('messages', messages))").alias("record")
    )
