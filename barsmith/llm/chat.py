"""Bring conversations of many layouts into one training format.

Records arrive as JSON in whatever layout their source uses. The nested field
paths present in a record are hashed; the hash selects a declared mapping
that turns the record into turns. The turns are then rendered with control
strings, which are escaped inside texts so that no text can end its own turn.

Everything is DataFrame expressions; no record leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn: <s>[INST]role[/INST]text</s>
TURN, ROLE_START, ROLE_END, TURN_END = "<s>", "[INST]", "[/INST]", "</s>"
# A control string, however often escaped, behind its first character.
ESCAPABLE = r"(<(?=\\*/?s>)|\[(?=\\*/?INST\]))"
ESCAPED = r"(<(?=\\+/?s>)|\[(?=\\+/?INST\]))\\"

ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Mapping:
    """Turns of one layout: a list of messages with a role and a text field,
    or a fixed order of (role, path) pairs."""

    paths: tuple[str, ...]
    messages: str | None = None
    role: str | None = None
    text: str | None = None
    fixed: tuple[tuple[str, str], ...] = ()


MAPPINGS = (
    Mapping(("role", "text"), role="role", text="text"),
    Mapping(("role", "content"), role="role", text="content"),
    Mapping(("messages[].content", "messages[].role"), "messages", "role", "content"),
    Mapping(("conversations[].from", "conversations[].value"), "conversations", "from", "value"),
    Mapping(("completion", "prompt"), fixed=(("user", "prompt"), ("assistant", "completion"))),
    Mapping(("prompt", "response"), fixed=(("user", "prompt"), ("assistant", "response"))),
    Mapping(("prompt", "response", "system"), fixed=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Mapping(("instruction", "output"), fixed=(("user", "instruction"), ("assistant", "output"))),
    Mapping(("input", "instruction", "output"), fixed=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)
PATHS = tuple(sorted({p for m in MAPPINGS for p in m.paths}))


def _value(record: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(record, "$." + path.replace("[]", "[0]"), kind)


def layout_fingerprint(record: Column) -> Column:
    """Hash of the known field paths that a VARIANT record has; a path whose
    value is null counts, unknown fields do not."""
    present = [F.when(_value(record, p, "variant").isNotNull(), F.lit(p)) for p in PATHS]
    return F.xxhash64(F.concat_ws("|", *present))


def _turn(role: Column, text: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.struct(F.coalesce(F.element_at(names, role), role).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _message_reader(mapping: Mapping) -> Callable[[Column], Column]:
    return lambda message: _turn(_value(message, mapping.role, "string"), _value(message, mapping.text, "string"))


def canonical_turns(record: Column, mappings: tuple[Mapping, ...] = MAPPINGS) -> Column:
    """The turns of a VARIANT record as ``array<struct<role, text>>``, or null
    when no mapping is declared for its layout. Missing roles and texts are
    empty strings."""
    fingerprint, turns = layout_fingerprint(record), F.lit(None)
    for m in mappings:
        if m.messages:
            own = F.transform(_value(record, m.messages, "array<variant>"), _message_reader(m))
        elif m.fixed:
            own = F.array(*[_turn(F.lit(role), _value(record, path, "string")) for role, path in m.fixed])
        else:
            own = F.array(_message_reader(m)(record))
        turns = F.when(fingerprint == F.xxhash64(F.lit("|".join(sorted(m.paths)))), own).otherwise(turns)
    return turns


def column_turns(columns: list[str], mappings: tuple[Mapping, ...] = MAPPINGS) -> Column:
    """The turns of a row whose fields are columns, as ``canonical_turns`` has
    them for a record. The columns present select the mapping for all rows, and texts may have any length."""
    known, turns = sorted(set(columns) & set(PATHS)), F.lit(None)
    fingerprint = F.xxhash64(F.lit("|".join(known)))
    for m in mappings:
        if not m.messages and set(m.paths) <= set(known):
            own = [_turn(F.lit(role), F.col(path)) for role, path in m.fixed] or [_turn(F.col(m.role), F.col(m.text))]
            turns = F.when(fingerprint == F.xxhash64(F.lit("|".join(sorted(m.paths)))), F.array(*own)).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    """``text`` with a backslash inside each control string; other text stays as it is."""
    return F.regexp_replace(text, ESCAPABLE, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1")


def render_turn(turn: Column) -> Column:
    """A turn as segments of text, each with whether it is trained on."""
    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    return F.array(
        segment(F.concat(F.lit(TURN + ROLE_START), escape(turn["role"]), F.lit(ROLE_END)), F.lit(False)),
        segment(escape(turn["text"]), turn["role"] == "assistant"),
        segment(F.lit(TURN_END), F.lit(False)))


def format_conversations(records: DataFrame, id_col: str, order_cols: list[str], json_col: str | None = None) -> DataFrame:
    """One training text per conversation: ``id_col, segments``.

    ``records`` holds JSON records, or without ``json_col`` typed columns, each
    row a whole conversation or one turn of it; records of the same ``id_col`` follow each other by ``order_cols``,
    nulls first, and ties by their turns. ``segments`` is
    ``array<struct<text, trained>>``; its texts joined are the formatted
    conversation, and ``trained`` is the loss mask: assistant texts only.
    Records in an unknown layout, with invalid JSON or with more JSON than Spark
    parses (about 20 million characters) add nothing; list them with ``unmapped_records``. Repeated records are repeated turns.
    """
    own = column_turns(records.columns) if json_col is None else canonical_turns(F.try_parse_json(json_col))
    turns = records.select(F.col(id_col), F.struct(*order_cols).alias("_at"), own.alias("_turns")).where(F.col("_turns").isNotNull())
    rendered = turns.select(id_col, "_at", "_turns", F.flatten(F.transform("_turns", render_turn)).alias("_segments"))
    ordered = rendered.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("_at", "_turns", "_segments"))).alias("_all"))
    return ordered.select(id_col, F.flatten(F.transform("_all", lambda x: x["_segments"])).alias("segments"))


def unmapped_records(records: DataFrame, json_col: str) -> DataFrame:
    """The records that ``format_conversations`` has no mapping for."""
    return records.where(canonical_turns(F.try_parse_json(json_col)).isNull())


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, ``array<struct<role, text>>``."""
    pieces = F.filter(F.split(formatted, TURN_END), lambda p: p != "")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, ROLE_END, 1)
        return F.struct(unescape(F.substring(head, len(TURN + ROLE_START) + 1, 2**31 - 1)).alias("role"),
                        unescape(F.substring(piece, F.length(head) + len(ROLE_END) + 1, F.length(piece))).alias("text"))

    return F.transform(pieces, turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations stored one turn per row (``conv_id, turn, role,
    text``) and describe what the formatted texts hold when read back:
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.

    The digests are of role, line feed, text, line feed of each turn, and of
    all text under the loss mask. Null roles and texts are empty, repeated rows are repeated turns, turns of
    equal number are ordered by role and text, and an empty table gives an empty result.
    """
    texts = format_conversations(conversations.select("conv_id", "turn", "role", "text"), "conv_id", ["turn"]).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("loss"))
    return texts.select("conv_id", "loss", F.length("formatted").cast("long").alias("formatted_chars"),
                        read_turns(F.col("formatted")).alias("turns")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
