"""Normalize JSON records in various prompt, instruction and message layouts to canonical turns.

A record's schema is the set of its nested field paths, such as ``messages[].content``, and its
fingerprint is a hash of that set. Each task resolves the layout once per fingerprint and caches it.
Layouts are declarative: they list the required paths and the paths to read turns from.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_json
from pyspark.sql.types import StringType

from taktline.llm.frames import Columns, compute_text_columns

_CANONICAL_SCHEMA = (
    "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
)
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def _extract_values(node: Any, path: str) -> list[Any]:
    """Return the non-null values at ``path``. A ``[]`` suffix on a field name expands the list's elements."""
    nodes = [node]
    for segment in path.split("."):
        nodes = [
            parent.get(segment.removesuffix("[]"))
            for parent in nodes
            if isinstance(parent, dict)
        ]
        if segment.endswith("[]"):
            nodes = [
                element
                for child in nodes
                if isinstance(child, list)
                for element in child
            ]
    return [value for value in nodes if value is not None]


def _extract_strings(node: Any, paths: Sequence[str]) -> list[str]:
    scalars = [
        value
        for path in paths
        for value in _extract_values(node, path)
        if not isinstance(value, dict | list)
    ]
    return [value if isinstance(value, str) else json.dumps(value) for value in scalars]


@dataclass(frozen=True)
class TurnSpec:
    """Extracts one turn, joining the non-empty values at the ``text`` paths with blank lines.

    The role is ``role`` if set, otherwise the value at ``role_at`` mapped through ``aliases``. An ``optional``
    turn is skipped if its text is empty.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str = ""
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: bool = False

    def read(self, node: Any) -> Iterator[tuple[str, str]]:
        text = "\n\n".join(filter(None, _extract_strings(node, self.text)))
        role = "".join(_extract_strings(node, [self.role_at]))
        if text or not self.optional:
            yield self.role or self.aliases.get(role, role), text


@dataclass(frozen=True)
class RepeatedTurnSpec:
    """Applies the ``turns`` specs to each element of the list at ``path``."""

    path: str
    turns: tuple[TurnSpec, ...]

    def read(self, node: Any) -> Iterator[tuple[str, str]]:
        return (
            turn
            for element in _extract_values(node, self.path)
            for spec in self.turns
            for turn in spec.read(element)
        )


@dataclass(frozen=True)
class ChatLayout:
    """Extraction rules for records whose schema contains every path in ``needs``."""

    name: str
    needs: tuple[str, ...]
    parts: tuple[TurnSpec | RepeatedTurnSpec, ...]


def _build_turn_pair(
    user_paths: tuple[str, ...], assistant_paths: tuple[str, ...]
) -> tuple[TurnSpec, TurnSpec]:
    return TurnSpec(user_paths, "user"), TurnSpec(assistant_paths, "assistant")


_SYSTEM_TURN = TurnSpec(
    ("system", "system_prompt", "system_instruction.parts[].text"),
    "system",
    optional=True,
)
_ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# The first matching layout is used, so message lists come before the flat fields that often summarize them.
LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM_TURN,
            RepeatedTurnSpec(
                "messages[]", (TurnSpec(("content", "content[].text"), role_at="role"),)
            ),
        ),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_TURN,
            RepeatedTurnSpec(
                "conversations[]",
                (TurnSpec(("value",), role_at="from", aliases=_ROLE_ALIASES),),
            ),
        ),
    ),
    ChatLayout(
        "parts",
        ("contents[].parts",),
        (
            _SYSTEM_TURN,
            RepeatedTurnSpec(
                "contents[]",
                (TurnSpec(("parts[].text",), role_at="role", aliases=_ROLE_ALIASES),),
            ),
        ),
    ),
    ChatLayout(
        "exchanges",
        ("dialog[].user", "dialog[].assistant"),
        (
            _SYSTEM_TURN,
            RepeatedTurnSpec("dialog[]", _build_turn_pair(("user",), ("assistant",))),
        ),
    ),
    ChatLayout(
        "instruction",
        ("instruction", "output"),
        (_SYSTEM_TURN, *_build_turn_pair(("instruction", "input"), ("output",))),
    ),
    ChatLayout(
        "task",
        ("instruction", "response"),
        (_SYSTEM_TURN, *_build_turn_pair(("instruction", "context"), ("response",))),
    ),
    ChatLayout(
        "completion",
        ("prompt", "completion"),
        (_SYSTEM_TURN, *_build_turn_pair(("prompt",), ("completion",))),
    ),
    ChatLayout(
        "preference",
        ("prompt", "chosen"),
        (_SYSTEM_TURN, *_build_turn_pair(("prompt",), ("chosen",))),
    ),
    ChatLayout(
        "reply",
        ("prompt", "response"),
        (_SYSTEM_TURN, *_build_turn_pair(("prompt",), ("response",))),
    ),
    ChatLayout(
        "question",
        ("question", "answer"),
        (_SYSTEM_TURN, *_build_turn_pair(("context", "question"), ("answer",))),
    ),
)


def collect_field_paths(record: Any) -> set[str]:
    """Return the paths of all fields at any depth, ignoring values, ordering and list lengths."""
    paths, stack = set(), [("", record)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, dict):
            children = [
                (f"{path}.{name}" if path else name, child)
                for name, child in node.items()
            ]
            paths.update(child_path for child_path, _ in children)
            stack += children
        elif isinstance(node, list):
            stack += [(f"{path}[]", element) for element in node]
    return paths


def _canonicalize_records(
    records: pa.Array,
    layouts: Sequence[ChatLayout],
    layout_cache: dict[str, ChatLayout | None],
) -> Columns:
    columns = {
        name: [None] * len(records) for name in ("fingerprint", "layout", "turns")
    }
    for row, raw_json in enumerate(records.to_pylist()):
        try:
            record = json.loads(raw_json)
        except (ValueError, RecursionError):
            continue
        paths = collect_field_paths(record)
        fingerprint = hashlib.blake2b(
            json.dumps(sorted(paths)).encode(), digest_size=8
        ).hexdigest()
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = next(
                (layout for layout in layouts if paths.issuperset(layout.needs)), None
            )
        columns["fingerprint"][row] = fingerprint
        if layout := layout_cache[fingerprint]:
            turns = (turn for spec in layout.parts for turn in spec.read(record))
            columns["layout"][row] = layout.name
            columns["turns"][row] = [
                tuple(value.encode(errors="replace") for value in turn)
                for turn in turns
            ]
    return columns


def with_canonical_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` from a JSON string or struct column, without a shuffle.

    Null roles and texts become empty strings, and unpaired surrogates become ``?``. Records that match no layout
    get a null layout and null turns but keep their fingerprint, so they can be counted by schema. All three
    columns are null for null records and invalid JSON.
    """
    source = (
        col(column)
        if records.schema[column].dataType == StringType()
        else to_json(column, _KEEP_NULLS_OPTIONS)
    )
    layout_cache: dict[str, ChatLayout | None] = {}
    return records.withColumns(
        compute_text_columns(
            lambda texts: _canonicalize_records(texts, layouts, layout_cache),
            _CANONICAL_SCHEMA,
            source=source,
        )
    )


def collect_turns(
    turn_rows: DataFrame, part_turns: int = 1024, part_bytes: int = 8 << 20
) -> DataFrame:
    """Aggregate ``conv_id``, ``turn``, ``role`` and ``text`` rows into ``conv_id``, a sortable ``part`` and ``turns``.

    Turns are ordered by turn number (nulls last), then role and text. Duplicates are kept, null roles and texts
    become empty strings, and null ``conv_id`` values form one group. Each part spans at most ``part_turns`` turn
    numbers and roughly ``part_bytes`` bytes, so a very long conversation never ends up in a single row.
    """
    bucketed = turn_rows.selectExpr(
        "conv_id",
        f"nvl(bigint(turn), {2**63 - 1}) AS number",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    ).selectExpr("*", f"number DIV {part_turns} AS stretch")
    window_spec = "PARTITION BY conv_id, stretch ORDER BY number, role, text ROWS UNBOUNDED PRECEDING"
    size_bucket = expr(
        f"sum(octet_length(role) + octet_length(text) + 32) OVER ({window_spec}) DIV {part_bytes}"
    )
    parts = bucketed.withColumn("filled", size_bucket).groupBy(
        "conv_id", "stretch", "filled"
    )
    turns = expr(
        "sort_array(collect_list((number, (role, text) AS turn))).turn AS turns"
    )
    return parts.agg(turns).selectExpr("conv_id", "(stretch, filled) AS part", "turns")
