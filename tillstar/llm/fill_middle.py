"""Fill-in-the-middle training texts, cut at line ends.

Texts are kept as zstandard frames that open on their own, each with the lines
and characters before it. To place a cut only the frame that holds it is
opened; texts and digests are read frame by frame in their new order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.scratch import settle
from tillstar.llm.words import utf8_values

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Bytes of text in a frame.
FRAME = 1 << 16

FRAMED = "doc_id string, lines long, chars long, marked boolean, frames array<struct<lines:bigint,chars:bigint,data:binary>>"
FILLED = "doc_id string, n_lines long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


def frames(text: bytes, size: int = FRAME) -> list[dict]:
    """``text`` in compressed frames with the ``lines`` and ``chars`` before each."""
    out, compressor = [], zstandard.ZstdCompressor(level=1)
    start = lines = chars = 0
    while start < len(text):
        end = min(start + size, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1  # inside a character
        part = text[start:end]
        out.append({"lines": lines, "chars": chars, "data": compressor.compress(part)})
        lines += part.count(b"\n")
        chars += len(part.decode())
        start = end
    return out


class FramedText:
    """Reads a text of ``n`` lines in ``frames`` from any line on."""

    def __init__(self, frames: list[dict], n: int, chars: int):
        self.frames, self.n, self.chars = frames, n, chars
        self._decompressor = zstandard.ZstdDecompressor()

    def _open(self, i: int) -> bytes:
        return self._decompressor.decompress(self.frames[i]["data"])

    def after(self, lines: int) -> tuple[int, int, int]:
        """Where the first ``lines`` lines end: frame, byte in it, characters up to there."""
        if lines == 0:
            return 0, 0, 0
        if lines == self.n:
            return len(self.frames), 0, self.chars
        i = bisect_left(self.frames, lines, key=lambda frame: frame["lines"]) - 1
        part = self._open(i)
        ends = np.flatnonzero(np.frombuffer(part, np.uint8) == 0x0A)
        at = int(ends[lines - self.frames[i]["lines"] - 1]) + 1
        return i, at, self.frames[i]["chars"] + len(part[:at].decode())

    def between(self, start: tuple[int, ...], end: tuple[int, ...]) -> Iterator[bytes]:
        """The text from one place to another, a frame at a time."""
        for i in range(start[0], end[0] + (end[1] > 0)):
            part = self._open(i)
            yield part[start[1] if i == start[0] else 0 : end[1] if i == end[0] else len(part)]


def framed_texts(documents: DataFrame) -> DataFrame:
    """The texts of ``documents`` as frames, with their numbers of lines and characters."""

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("doc_id", pa.string()), ("lines", pa.int64()), ("chars", pa.int64()), ("marked", pa.bool_()),
            ("frames", pa.list_(pa.struct([("lines", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))),
        ])
        marks = [mark.encode() for mark in MARKERS]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8_values(batch["text"])):
                lines = text.count(b"\n") + (text[-1:] not in (b"", b"\n"))
                marked = any(mark in text for mark in marks)
                rows.append((doc_id, lines, len(text.decode()), marked, frames(text)))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, schema.types)], schema=schema)

    return documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInArrow(framed, FRAMED)


def fill_in_middle(documents: DataFrame, *, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Each text as prefix, suffix and middle, so that a model learns to fill in.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A text
    is cut at two line ends that follow from ``seed`` and ``doc_id``. ``form`` is
    ``psm`` if the prefix comes first in ``output``, ``spm`` if the suffix does;
    the middle is last. Only ``percent`` of the texts are cut; the others, empty
    ones and those that contain a marker stay ``plain``, with null
    ``prefix_chars`` and ``middle_chars``.

    There is one row for each input row, repeated ones included. A null text is
    empty, a null ``doc_id`` stays null and counts as an empty one.
    """

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in FILLED.split(", ")]
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            rows = [transformed(**row) for row in batch.to_pylist()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    def transformed(doc_id: str | None, lines: int, chars: int, marked: bool, frames: list[dict]) -> tuple:
        chosen = hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).digest()
        one, two, cut, order = (int.from_bytes(chosen[i : i + 4]) for i in (0, 4, 8, 12))
        text = FramedText(frames, lines, chars)
        begin, end = text.after(0), text.after(lines)
        first, second = (text.after(n) for n in sorted((one % (lines + 1), two % (lines + 1))))
        if not frames or marked or cut % 100 >= percent:
            form, parts = "plain", [("", begin, end)]
        else:
            prefix, suffix, middle = zip(MARKERS, (begin, second, first), (first, end, second))
            form = "spm" if order % 100 < suffix_first_percent else "psm"
            parts = [suffix, prefix, middle] if form == "spm" else [prefix, suffix, middle]
        digest, output = hashlib.sha256(), []
        for mark, start, stop in parts:
            for piece in (mark.encode(), *text.between(start, stop)):
                digest.update(piece)
                output.append(piece)
        sizes = (None, None) if form == "plain" else (first[2], second[2] - first[2])
        return doc_id, lines, form, *sizes, b"".join(output).decode(), digest.hexdigest()

    result = settle(framed_texts(documents), "framed-texts").mapInArrow(filled, FILLED)
    return result.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in MARKERS))
    first, second, middle = (parts.getItem(i) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
    )
