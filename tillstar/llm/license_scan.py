"""Finds short license notices in texts, allowing for small edits.

A phrase with at most ``k`` edits leaves one of its ``k + 1`` pieces intact.
All pieces are searched at once; around each hit the regex library looks for
the phrase with bounded errors and reports the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillstar.llm.words import spaced_words, utf8_values


@dataclass(frozen=True)
class Notice:
    """A phrase in plain lower-case words, its label and the edits it may have."""

    phrase: str
    label: str
    edits: int = 0

    @cached_property
    def text(self) -> str:
        return f" {self.phrase} "

    @cached_property
    def pieces(self) -> list[tuple[int, str]]:
        """``edits + 1`` pieces of the phrase with their offsets."""
        cuts = [len(self.text) * i // (self.edits + 1) for i in range(self.edits + 2)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(f"(?b)(?:{regex.escape(self.text, literal_spaces=True)}){{e<={self.edits}}}")


#: Names that count wherever their words stand together.
NAMES = (
    Notice("mit license", "mit"),
    Notice("apache license", "apache"),
    Notice("general public license", "gpl"),
)

#: Opening or identifying phrases of common licenses, found despite edits.
NOTICES = (
    Notice("permission is hereby granted free of charge to any person", "mit", 5),
    Notice("released under the mit license", "mit", 3),
    Notice("licensed under the apache license version 2 0", "apache", 4),
    Notice("you may not use this file except in compliance with the license", "apache", 5),
    Notice("under the terms of the gnu general public license", "gpl", 4),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("gnu affero general public license", "agpl", 3),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("mozilla public license version", "mpl", 3),
    Notice("subject to the terms of the mozilla public license", "mpl", 4),
    Notice("licensed under a creative commons attribution", "cc-by", 4),
    Notice("permission to use copy modify and or distribute this software", "isc", 5),
    Notice("this is free and unencumbered software released into the public domain", "unlicense", 5),
    Notice("all rights reserved", "proprietary", 1),
)

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, spans array<struct<label: string, start: long, end: long, edits: int>>"
)


class Scanner:
    """Searches texts for names and notices."""

    def __init__(self, names: tuple[Notice, ...], notices: tuple[Notice, ...]):
        self.names = [(name, name.text.encode()) for name in names]
        seeds: dict[str, list[tuple[Notice, int]]] = {}
        for notice in notices:
            for offset, piece in notice.pieces:
                seeds.setdefault(piece, []).append((notice, offset))
        self.seeds = ahocorasick.Automaton()
        for piece, places in seeds.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()

    def scan(self, text: bytes) -> tuple:
        words = spaced_words(text)
        names = [(start, name.label) for name, phrase in self.names for start in _places(words, phrase)]
        # Word number of a place: the spaces before it.
        starts = [words.count(b" ", 0, at) for at in (min(names)[0], max(names)[0])] if names else [None, None]
        spans = self._notices(words.decode("utf-8", "replace")) if words != b"  " else []
        base = {label for _, label in names}
        sure = 1.0 if names else max((1 - edits / (end_at - at) for _, at, end_at, edits, _ in spans), default=0.0)
        return (
            max(0, words.count(b" ") - 1) if words != b"  " else 0,
            len(names),
            *starts,
            ",".join(sorted(base)),
            ",".join(sorted(base | {span[0] for span in spans})),
            sure,
            [{"label": label, "start": n, "end": n_end, "edits": edits} for label, _, _, edits, (n, n_end) in spans],
        )

    def _notices(self, words: str) -> list[tuple]:
        """Label, character span, edits and word span of each notice, in order."""
        spans: dict[tuple[str, int], tuple] = {}
        searched: dict[Notice, int] = {}
        for last, (size, places) in self.seeds.iter(words):
            for notice, offset in places:
                begin = max(0, last + 1 - size - offset - notice.edits)
                end = begin + len(notice.text) + 2 * notice.edits + 1
                if last < searched.get(notice, -1):
                    continue  # inside the notice that an earlier piece has found
                if found := notice.pattern.search(words, begin, end):
                    searched[notice] = found.end()
                    at, stop, edits = found.start(), found.end(), sum(found.fuzzy_counts)
                    first = words.count(" ", 0, at + 1) - (words[at] == " ")
                    n_words = len(words[at:stop].split())
                    spans[notice.label, at] = (notice.label, at, stop, edits, (first, first + n_words))
        return sorted(spans.values(), key=lambda span: (span[1], span[0]))


def _places(words: bytes, phrase: bytes) -> Iterator[int]:
    at = words.find(phrase)
    while at >= 0:
        yield at
        # The closing space of one place may open the next.
        at = words.find(phrase, at + len(phrase) - 1)


def scan_licenses(
    documents: DataFrame, *, names: tuple[Notice, ...] = NAMES, notices: tuple[Notice, ...] = NOTICES
) -> DataFrame:
    """License names and notices in each document, one row for each input row.

    ``documents`` has ``doc_id`` and ``text``. ``n_base`` counts the places of
    ``names``, ``first_word`` and ``last_word`` are the first and last of them
    (words from 0, else null). ``labels`` also has those of the ``notices``
    found, which ``spans`` lists with their words and edits. ``score`` is 1
    with a name, else the likeness of the closest notice, 0 without one.

    Null and empty texts have no words and score 0; repeated rows each get a
    row; null ids are kept and other columns ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(names, notices)
        for batch in batches:
            rows = [scanner.scan(text) for text in utf8_values(batch["text"])]
            columns = list(zip(*rows)) if rows else [[]] * (len(schema) - 1)
            arrays = [batch["doc_id"], *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    spans = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n_words", pa.int64()),
            ("n_base", pa.int64()),
            ("first_word", pa.int64()),
            ("last_word", pa.int64()),
            ("base_labels", pa.string()),
            ("labels", pa.string()),
            ("score", pa.float64()),
            ("spans", pa.list_(spans)),
        ]
    )
    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(scan, SCHEMA)
