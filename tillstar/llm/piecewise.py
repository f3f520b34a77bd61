"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over seven bytes cuts a text into pieces wherever its low bits
are zero, so an edit moves only the cuts near it. Each piece adds two symbols
to the signature. A fingerprint holds the signatures for three block sizes;
two fingerprints are compared by edit distance where their sizes meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = 7
#: A signature has fewer pieces than this at the fingerprint's smallest block size.
MAX_PIECES = 64
LEVELS = 3
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
PAIRS = np.array([a + b for a in SYMBOLS for b in SYMBOLS])
#: Bytes hashed at a time, so a very long text needs little memory beside itself.
BLOCK = 1 << 20
#: Odd multipliers of the rolling hash and its mixing step.
ROLL, MIX = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


def _rolling(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``SPAN`` bytes that end at each byte after the first six."""
    n = len(data) - SPAN + 1
    value = data[:n].astype(np.uint32)
    for i in range(1, SPAN):
        value *= ROLL
        value += data[i : i + n]
    value ^= value >> np.uint32(15)
    value *= MIX
    value ^= value >> np.uint32(13)
    return value


def fingerprint(text: bytes) -> str:
    """``level:signature:signature:signature`` for block sizes 2**level and up."""
    data = np.frombuffer(b"\0" * (SPAN - 1) + text, np.uint8)
    cuts, levels, sums, total = [], [], [], np.uint64(0)
    for start in range(0, len(text), BLOCK):
        rolled = _rolling(data[start : start + BLOCK + SPAN - 1])
        upto = np.cumsum(rolled, dtype=np.uint64) + total
        total = upto[-1]
        at = np.flatnonzero((rolled & np.uint32(1)) == 0)
        low = rolled[at]
        low = np.where(low == 0, np.uint32(1 << 31), low & (~low + np.uint32(1)))
        cuts.append(at + start)
        levels.append(np.log2(low.astype(np.float64)).astype(np.int8))
        sums.append(upto[at])
    level = np.concatenate(levels) if levels else np.zeros(0, np.int8)
    at_cut = np.concatenate(sums) if sums else np.zeros(0, np.uint64)
    counts = np.bincount(level, minlength=33)[::-1].cumsum()[::-1]
    first = next(i for i in range(1, 33) if counts[i] < MAX_PIECES)
    signatures = [_signature(at_cut[level >= i], total) for i in range(first, first + LEVELS)]
    return f"{first}:" + ":".join(signatures)


def _signature(sums: np.ndarray, total: np.uint64) -> str:
    """Two symbols for each piece; the last piece runs to the end of the text."""
    ends = np.append(sums, total)
    pieces = np.diff(ends, prepend=np.uint64(0))
    pieces = pieces[pieces != 0] * np.uint64(0x9E3779B97F4A7C15)
    return "".join(PAIRS[(pieces >> np.uint64(52)).astype(np.int64)])


def _common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, by bit-parallel addition."""
    places: dict[str, int] = {}
    for i, symbol in enumerate(a):
        places[symbol] = places.get(symbol, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for symbol in b:
        hit = row & places.get(symbol, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def likeness(a: str, b: str) -> float:
    """1 less the share of pieces inserted or deleted between two fingerprints.

    Of the block sizes both have, the most alike counts; without a common size
    the texts differ too much in length and the likeness is 0.
    """
    if a == b:
        return 1.0
    (level_a, *of_a), (level_b, *of_b) = a.split(":"), b.split(":")
    by_level = {int(level_b) + i: signature for i, signature in enumerate(of_b)}
    best = 0.0
    for i, signature in enumerate(of_a):
        other = by_level.get(int(level_a) + i)
        if signature and other:
            one = [signature[j : j + 2] for j in range(0, len(signature), 2)]
            two = [other[j : j + 2] for j in range(0, len(other), 2)]
            best = max(best, 2 * _common(one, two) / (len(one) + len(two)))
    return best


def splice(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_edits(documents: DataFrame, *, ranges: int | None = None) -> DataFrame:
    """Fingerprints of each text and of its splice with the next document.

    ``documents`` has ``doc_id`` and ``text``. The next document is the one
    with the next smaller id, after the last the first. The result has a row
    for each input row: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``.

    The ids are cut into ``ranges`` of like size (by default as many as the
    session has shuffle partitions); the first row of a range also goes to the
    range before it, so each range is done alone.
    Null texts count as empty, null ids come last, equal ids follow the order
    of their texts, and a single row follows itself.
    """
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_ranges = ranges or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = ids.agg(
        F.percentile_approx("doc_id", [i / n_ranges for i in range(1, n_ranges)] or [0.5], 100 * n_ranges).alias("cuts")
    ).first()["cuts"]
    cuts = sorted(set(cuts or []), reverse=True)
    # Range 0 has the largest ids; rows without an id are a range of their own.
    spark = documents.sparkSession
    bounds = F.lit(cuts) if cuts else F.array().cast("array<bigint>")
    last = len(cuts) + 1
    place = F.when(F.col("doc_id").isNull(), F.lit(last)).otherwise(
        F.size(F.filter(bounds, lambda cut: cut > F.col("doc_id")))
    )
    ranged = ids.withColumn("range", place)
    firsts = {row["range"]: row["id"] for row in ranged.groupBy("range").agg(F.max("doc_id").alias("id")).collect()}
    order = sorted(firsts)
    before = {here: order[i - 1] for i, here in enumerate(order)}
    heads = spark.createDataFrame(
        [(here, firsts[here], before[here]) for here in order], "head_range int, head_id long, to_range int"
    )
    is_head = (F.col("range") == F.col("head_range")) & F.col("doc_id").eqNullSafe(F.col("head_id"))
    placed = ranged.join(F.broadcast(heads), is_head, "left").select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.explode(
            F.when(
                F.col("head_range").isNotNull(),
                F.array(
                    F.struct(F.col("range"), F.lit(False).alias("guest")),
                    F.struct(F.col("to_range").alias("range"), F.lit(True).alias("guest")),
                ),
            ).otherwise(F.array(F.struct(F.col("range"), F.lit(False).alias("guest"))))
        ).alias("place"),
    )
    by_range = (
        placed.select("doc_id", "text", "place.range", "place.guest")
        .repartitionById(last + 1, F.col("range"))
        .sortWithinPartitions("range", "guest", F.col("doc_id").desc_nulls_last(), "text")
    )
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return by_range.mapInArrow(_compare_ranges, schema)


def _compare_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each row with the one after it, up to a range's first guest."""
    held = None
    for batch in batches:
        out = []
        for doc_id, text, place, guest in zip(*(batch[name].to_pylist() for name in ("doc_id", "text", "range", "guest"))):
            # After the first guest nothing is held until the next range begins.
            if guest and held is None:
                continue
            row = (doc_id, text, fingerprint(text.encode()))
            if held is not None:
                out.append(_compared(held, row))
            held = None if guest else row
        yield pa.RecordBatch.from_pylist(out, schema=RESULT)


RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def _compared(row: tuple, following: tuple) -> dict:
    doc_id, text, own = row
    edited = splice(text, following[1]).encode()
    changed = fingerprint(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited).hexdigest(),
        "fingerprint": own,
        "edited_fingerprint": changed,
        "near_edited": likeness(own, changed),
        "near_next": likeness(own, following[2]),
    }
