"""Detect licenses and rights notices with ordered signature rules.

A single Aho-Corasick pass finds the keywords in a text, and only signatures whose keyword is present are
evaluated. Overlaps are then resolved: a detection contained in a longer one is suppressed, so ``CC BY-NC``
is not also reported as ``CC BY``. Among the remaining overlapping detections, the strongest is kept.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taktline.llm.frames import Columns, compute_text_columns
from taktline.llm.license_signatures import SIGNATURES, Signature

_SCAN_SCHEMA = (
    "n_words bigint, licenses array<string>, score double, "
    "detections array<struct<start: bigint, end: bigint, signature: int, label: string, suppressed: boolean>>"
)
# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)


@dataclass(order=True)
class Detection:
    """A match over the word range ``[start, end)``. ``signature`` is an index into the signature list."""

    start: int
    end: int
    signature: int
    label: str
    suppressed: bool = False


class LicenseScanner:
    """Match texts against compiled signatures, indexed by keyword."""

    def __init__(self, signatures: Sequence[Signature]) -> None:
        self.signatures = signatures
        self.patterns = [
            re.compile(f" (?:{signature.pattern.lower()})(?= )")
            for signature in signatures
        ]
        indices_by_keyword = defaultdict(list)
        for index, signature in enumerate(signatures):
            indices_by_keyword[signature.keyword].append(index)
        self.keywords = ahocorasick.Automaton()
        for keyword, indices in indices_by_keyword.items():
            self.keywords.add_word(keyword, indices)
        self.keywords.make_automaton()

    def detect(self, words: list[bytes]) -> list[Detection]:
        """Return all matches in a sequence of normalized words, sorted by position."""
        text = f" {b' '.join(words).decode()} "
        candidates = {
            index for _, indices in self.keywords.iter(text) for index in indices
        }
        matches = [
            (match.span(), index)
            for index in candidates
            for match in self.patterns[index].finditer(text)
        ]
        if not matches:
            return []
        space_offsets = np.flatnonzero(
            np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" ")
        )
        detections = [
            Detection(
                *space_offsets.searchsorted(span).tolist(), i, self.signatures[i].label
            )
            for span, i in matches
        ]
        self._suppress(detections, len(words))
        return sorted(detections)

    def _suppress(self, detections: list[Detection], n_words: int) -> None:
        def priority_key(detection: Detection) -> tuple[float, int, int]:
            return (
                -self.signatures[detection.signature].strength,
                detection.signature,
                detection.start,
            )

        max_end = 0
        for detection in sorted(
            detections, key=lambda d: (d.start, -d.end, priority_key(d))
        ):
            detection.suppressed, max_end = detection.end <= max_end, max(
                max_end, detection.end
            )
        covered = np.zeros(n_words, bool)
        for detection in sorted(detections, key=priority_key):
            detection.suppressed |= bool(covered[detection.start : detection.end].any())
            covered[detection.start : detection.end] |= not detection.suppressed

    def scan(self, texts: pa.Array) -> Columns:
        """Scan a chunk of texts and return the result columns."""
        columns = defaultdict(list)
        for text in texts.cast(pa.large_binary()).to_pylist():
            words = text.translate(_NORMALIZATION_TABLE).split()
            detections = self.detect(words)
            unsuppressed = [
                self.signatures[i]
                for i in sorted({d.signature for d in detections if not d.suppressed})
            ]
            columns["n_words"].append(len(words))
            columns["licenses"].append(
                sorted({signature.label for signature in unsuppressed})
            )
            columns["score"].append(
                1 - math.prod(1 - signature.strength for signature in unsuppressed)
            )
            columns["detections"].append([vars(detection) for detection in detections])
        return columns


def with_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``score``, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. ``detections`` lists every
    match, including suppressed ones, and ``licenses`` holds the sorted labels of the unsuppressed matches.
    ``score`` is the probability that at least one unsuppressed signature is correct. A null or empty text has no
    detections and a score of 0.
    """
    return docs.withColumns(
        compute_text_columns(LicenseScanner(signatures).scan, _SCAN_SCHEMA)
    )
