"""Normalize chat records of different layouts to one training format using only DataFrame functions.

A record's *fingerprint* is the hash of its nested field paths. Each fingerprint is matched once to
the declared `Layout` that covers the most fields, and that layout converts all records with the
fingerprint to canonical turns. Turns are then serialized as

    ### user: What is 2 + 2?</turn>
    ### assistant: 4</turn>

Delimiters inside roles and texts are escaped, so message content cannot inject a turn.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    is_variant_null,
    lit,
    map_entries,
    posexplode_outer,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from carelens.llm.corpus import sanitize_text
from carelens.llm.relational import lookup_join, stored

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"
TRAINED_ROLE = "assistant"

# Escape sequences for the delimiters. Backslashes are escaped first, so every backslash in the
# output starts an escape sequence and unescaping in reverse order is lossless.
TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
ROLE_ESCAPES = (*TEXT_ESCAPES, (":", r"\c"))

# Maximum field nesting depth included in a fingerprint, e.g. `messages[].content[].text`.
PATH_DEPTH = 3

_TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for a single turn, or for an array of turns if `each` is set.

    The role is `role` if set, otherwise the value of `role_field`. Non-empty `text_fields` are
    joined with a blank line. A single turn is omitted if none of its fields is present.
    """

    text_fields: tuple[str, ...]
    role: str | None = None
    role_field: str | None = None
    each: str | None = None

    @property
    def fields(self) -> list[str]:
        return [*self.text_fields, *filter(None, [self.role_field])]

    @property
    def paths(self) -> list[str]:
        return [f"{self.each}[].{name}" if self.each else name for name in self.fields]


@dataclass(frozen=True)
class Layout:
    """A chat record format: ordered turn specs and a mapping to canonical role names."""

    name: str
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


_SYSTEM = TurnSpec(("system",), role="system")

LAYOUTS = (
    Layout("turn", (TurnSpec(("text", "content"), role_field="role"),)),
    Layout(
        "messages",
        (_SYSTEM, TurnSpec(("content",), role_field="role", each="messages")),
    ),
    Layout(
        "speakers",
        (_SYSTEM, TurnSpec(("value",), role_field="from", each="conversations")),
        {"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            TurnSpec(("instruction", "input"), "user"),
            TurnSpec(("output",), "assistant"),
        ),
    ),
    Layout(
        "prompt",
        (
            _SYSTEM,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("completion", "response"), "assistant"),
        ),
    ),
    Layout(
        "question",
        (
            _SYSTEM,
            TurnSpec(("context", "question"), "user"),
            TurnSpec(("answer",), "assistant"),
        ),
    ),
)


def json_records(df: DataFrame, json_col: str) -> DataFrame:
    """Build one record per conversation from `conv_id` and JSON. Invalid JSON yields no fields."""
    return _records(df, lit(0), try_parse_json(json_col))


def typed_records(df: DataFrame) -> DataFrame:
    """Build one record per conversation from `conv_id` and all other columns."""
    fields = (col(f"`{name}`") for name in df.columns if name != "conv_id")
    return _records(df, lit(0), to_variant_object(struct(*fields)))


def turn_records(df: DataFrame) -> DataFrame:
    """Build one record per turn using only `conv_id`, `turn`, `role` and `text`."""
    return _records(df, col("turn"), to_variant_object(struct("role", sanitize_text())))


def match_layouts(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one row per `fingerprint` with its `paths`, `records` count and best `layout`.

    Null fields are treated as absent. Ties in the number of matched fields go to the earlier
    layout, and `layout` is null if no layout matches any field.
    """
    counts_df = records_df.groupBy(_record_paths().alias("paths")).agg(
        count("*").alias("records")
    )
    layout_scores = [
        struct(
            size(array_intersect("paths", lit(_layout_paths(layout)))).alias("read"),
            lit(-index).alias("precedence"),
            lit(layout.name).alias("name"),
        )
        for index, layout in enumerate(layouts)
    ]
    best_match = array_max(array(*layout_scores))
    return counts_df.select(
        xxhash64("paths").alias("fingerprint"),
        *("paths", "records"),
        when(best_match["read"] > 0, best_match["name"]).alias("layout"),
    )


def canonical_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode records into turns: `conv_id`, record `position`, turn `index`, `role` and `text`.

    A missing role or text becomes an empty string. A record with no matching layout yields one row
    with null `layout`, `index`, `role` and `text`, so its conversation is not silently dropped.
    """
    layouts_df = stored(
        match_layouts(records_df, layouts).select("fingerprint", "layout"), "layouts"
    )
    fingerprinted_df = records_df.withColumn("fingerprint", xxhash64(_record_paths()))
    turns = coalesce(
        *(
            when(col("layout") == layout.name, _extract_turns(layout))
            for layout in layouts
        )
    )
    return (
        lookup_join(fingerprinted_df, layouts_df, ["fingerprint"])
        .select(
            "conv_id",
            "position",
            "layout",
            posexplode_outer(turns).alias("index", "turn"),
        )
        .select("conv_id", "position", "index", "turn.role", "turn.text", "layout")
    )


def format_conversations(
    turns_df: DataFrame, positions_per_part: int = 256
) -> DataFrame:
    """Serialize canonical turns, returning `conv_id`, `part`, `formatted` and `loss_spans`.

    Conversations are split every `positions_per_part` positions so that no task has to collect a
    very long one. Loss spans (zero-based `start` and `length`, in code points) cover the escaped
    assistant texts. Turns with a null position come last, ties are broken by role and text, and
    duplicate turns are kept. A null `conv_id` is treated as a regular ID. Texts are never
    truncated, and empty input yields empty output.
    """
    header = concat(lit(TURN_START), _escape(col("role"), ROLE_ESCAPES), lit(ROLE_END))
    escaped_df = turns_df.withColumns(
        {
            "part": floor(col("position") / positions_per_part),
            "head": header,
            "body": _escape(col("text"), TEXT_ESCAPES),
        }
    )
    length = F.length("head") + F.length("body") + len(TURN_END)
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("position", "index", "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = escaped_df.withColumn(
        "offset", F.sum(length).over(cumulative_window) - length
    )
    span = struct(
        (col("offset") + F.length("head")).cast("int").alias("start"),
        F.length("body").alias("length"),
    )
    loss_spans = collect_list(when(col("role") == TRAINED_ROLE, span))
    return offsets_df.groupBy("conv_id", "part").agg(
        _concat_ordered(concat("head", "body", lit(TURN_END)), col("offset")).alias(
            "formatted"
        ),
        sort_array(loss_spans).alias("loss_spans"),
    )


def parse_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse each formatted part back into `turns` and the unescaped `loss_text`."""

    def parse_turn(serialized: Column) -> Column:
        role_and_text = split(substr(serialized, lit(len(TURN_START) + 1)), ROLE_END, 2)
        return struct(
            _unescape(role_and_text[0], ROLE_ESCAPES).alias("role"),
            _unescape(role_and_text[1], TEXT_ESCAPES).alias("text"),
        )

    def extract_span_text(span: Column) -> Column:
        return _unescape(
            substr("formatted", span["start"] + 1, span["length"]), TEXT_ESCAPES
        )

    return formatted_df.select(
        *("conv_id", "part", "formatted"),
        transform(array_remove(split("formatted", TURN_END), ""), parse_turn).alias(
            "turns"
        ),
        array_join(transform("loss_spans", extract_span_text), "").alias("loss_text"),
    )


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the parsed output for validation against the source.

    A digest needs a conversation's full text in one value, so the few multi-part conversations
    are reassembled after parsing. Single-part conversations are not shuffled.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    join_key = xxhash64("conv_id").alias("key")
    parts_df = parse_conversations(formatted_df).select(
        *(join_key, "conv_id", "part", "loss_text"),
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        F.length("formatted").alias("formatted_chars"),
    )
    multipart_keys_df = stored(
        formatted_df.groupBy(join_key).count().filter("count > 1"), "long-conversations"
    )
    sort_key = struct(col("part").isNull(), "part")
    merged_df = (
        lookup_join(parts_df, multipart_keys_df, ["key"], "left_semi")
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
            *(
                _concat_ordered(col(name), sort_key).alias(name)
                for name in ("transcript", "loss_text")
            ),
        )
    )
    single_part_df = lookup_join(
        parts_df, multipart_keys_df, ["key"], "left_anti"
    ).select(merged_df.columns)
    return single_part_df.union(merged_df).select(
        *("conv_id", "n_turns"),
        sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def round_trip(conversations_df: DataFrame) -> DataFrame:
    """Format a table of turns, write it out, then read it back and compute digests."""
    formatted_df = format_conversations(canonical_turns(turn_records(conversations_df)))
    return digest_conversations(stored(formatted_df, "conversations"))


def _records(df: DataFrame, position: Column, record: Column) -> DataFrame:
    return df.select(
        "conv_id", position.cast("long").alias("position"), record.alias("record")
    )


def _layout_paths(layout: Layout) -> list[str]:
    return [path for spec in layout.turns for path in spec.paths]


def _record_paths() -> Column:
    return sort_array(array_distinct(_nested_paths(col("record"), lit(""), PATH_DEPTH)))


def _nested_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return the paths of an object's non-null fields, or an empty array for a non-object."""

    def flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
        return coalesce(flatten(transform(items, func)), array().cast("array<string>"))

    def get_field_paths(entry: Column) -> Column:
        path = concat(prefix, entry.key)
        if depth == 1:
            return array(path)
        items = try_variant_get(entry.value, "$", "array<variant>")
        item_prefix = concat(path, lit("[]."))
        return concat(
            array(path),
            _nested_paths(entry.value, concat(path, lit(".")), depth - 1),
            flat_map(items, lambda item: _nested_paths(item, item_prefix, depth - 1)),
        )

    entries = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    non_null_entries = F.filter(
        entries, lambda x: x.value.isNotNull() & ~is_variant_null(x.value)
    )
    return flat_map(non_null_entries, get_field_paths)


def _extract_turns(layout: Layout) -> Column:
    """Extract canonical turns from the `record` column using the given layout."""
    record = col("record")
    empty_turns = array().cast(_TURNS_TYPE)

    def get_field(value: Column, name: str) -> Column:
        return try_variant_get(value, f"$.{name}", "string")

    def apply_spec(spec: TurnSpec) -> Column:
        def build_turn(value: Column) -> Column:
            role = lit(spec.role) if spec.role else get_field(value, spec.role_field)
            mapped_roles = (
                when(role == alias, name) for alias, name in layout.roles.items()
            )
            texts = array(*(get_field(value, name) for name in spec.text_fields))
            text = array_join(array_remove(texts, ""), "\n\n")
            return struct(
                coalesce(*mapped_roles, role, lit("")).alias("role"), text.alias("text")
            )

        if spec.each:
            items = try_variant_get(record, f"$.{spec.each}", "array<variant>")
            return coalesce(transform(items, build_turn), empty_turns)
        has_any_field = coalesce(
            *(get_field(record, name) for name in spec.fields)
        ).isNotNull()
        return when(has_any_field, array(build_turn(record))).otherwise(empty_turns)

    return concat(*map(apply_spec, layout.turns))


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    for literal, escaped in escapes:
        text = replace(text, lit(literal), lit(escaped))
    return text


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return _escape(text, [(escaped, literal) for literal, escaped in reversed(escapes)])


def _concat_ordered(text: Column, sort_key: Column) -> Column:
    """Build an aggregate that concatenates a group's texts in `sort_key` order."""
    entries = sort_array(
        collect_list(struct(sort_key.alias("order"), text.alias("text")))
    )
    return array_join(entries["text"], "")
