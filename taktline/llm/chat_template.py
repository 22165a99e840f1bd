"""Render canonical turns as training text with a loss mask, in a format that can be parsed back losslessly."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from taktline.llm.frames import ddl_to_arrow_schema

_FORMATTED_SCHEMA = (
    "formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGESTS_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening + role + separator + text + closing``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of any of these
    three markers or any ``reserved`` string. This prevents a text from closing its turn or spoofing another role.
    """

    opening: str = "[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for marker, other in product(self._controls, repeat=2):
            overlap = (
                any(other.startswith(marker[i:]) for i in range(1, len(marker)))
                or marker != other
                and other in marker
            )
            if overlap or len(marker) < 2 or "\\" in marker:
                raise ValueError(
                    f"Control strings need two characters, no backslash and no overlap: {marker} {other}"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    @cached_property
    def _unsafe(self) -> re.Pattern:
        return re.compile(
            "|".join(
                [
                    r"\\",
                    *(
                        f"{re.escape(c[0])}(?={re.escape(c[1:])})"
                        for c in self._controls
                    ),
                ]
            )
        )

    def escape(self, text: str) -> str:
        return self._unsafe.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss spans, the code point ranges of texts from ``trained_roles``."""
        rendered_turns, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role) + self.separator
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            rendered_turns.append(header + body + self.closing)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text back into ``(role, text)`` turns."""
        turns = (
            turn.removeprefix(self.opening).split(self.separator)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def with_formatted_chat(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` from the ``turns`` column, without a shuffle.

    Null or empty ``turns`` produce an empty string with no spans, and null roles and texts are treated as empty.
    Concatenating a conversation's formatted parts in order gives the text of the full conversation.
    """
    result_type = pa.struct(ddl_to_arrow_schema(_FORMATTED_SCHEMA))

    def render(conversations: pa.Array) -> pa.Array:
        turn_lists = (
            filter(None, conversation.as_py() or ()) for conversation in conversations
        )
        return pa.array(
            [
                template.render((t["role"] or "", t["text"] or "") for t in turns)
                for turns in turn_lists
            ],
            result_type,
        )

    result = arrow_udf(render, _FORMATTED_SCHEMA)("turns")
    return chats.withColumns({field.name: result[field.name] for field in result_type})


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted parts and compute counts and checksums per ``conv_id`` for reconciliation with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text within the loss spans. Parts are streamed in ``part`` order,
    so a conversation does not need to fit in memory.
    """
    schema = ddl_to_arrow_schema(_DIGESTS_SCHEMA)

    def digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["formatted"])
            for role, text in template.parse(part["formatted"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                text = template.unescape(part["formatted"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(schema.names, values, strict=True))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        for rows in batched(
            (
                digest_conversation(*group)
                for group in groupby(parts, lambda part: part["conv_id"])
            ),
            4096,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    parts = formatted.select(
        col("conv_id").cast("long").alias("conv_id"), "part", "formatted", "loss_spans"
    )
    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digest_partition, _DIGESTS_SCHEMA)
    )
