"""Keeps one of all lines that say nearly the same, over a whole corpus.

Lines get MinHash signatures of their character shingles. All lines that agree
in a band of the signature are compared by exact Jaccard similarity, similar
ones are joined into components, and of each component the first line stays.
Lines shorter than a shingle are repeats only if they are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import components
from tillstar.llm.scratch import settle

SHINGLE = 8
#: Twelve bands of five: lines with similarity 0.8 share a band with probability 0.99.
BANDS, ROWS = 12, 5
#: Characters hashed at a time: the arrays stay in the processor's cache.
BLOCK = 1 << 17
#: Lines compared in one group; a band with more is cut into blocks that meet in pairs.
GROUP = 4096

_MULTIPLIERS = (np.random.default_rng(7).integers(0, 1 << 31, BANDS * ROWS, np.uint32) << np.uint32(1)) | np.uint32(1)


def _shingle_hashes(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``SHINGLE`` characters that begin at each place."""
    value = codes * np.uint32(0x9E3779B1)
    for step in (1, 2, 4):
        value = value[:-step] * np.uint32(0x85EBCA6B) + value[step:]
        value ^= value >> np.uint32(15)
    return value


def signature_bands(lines: list[str]) -> np.ndarray:
    """The bands of each line's signature, a row of ``BANDS`` longs for each line."""
    out, first = [], 0
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    while first < len(lines):
        upto, chars = first, 0
        while upto < len(lines) and (upto == first or chars + sizes[upto] <= BLOCK):
            chars += sizes[upto]
            upto += 1
        codes = np.frombuffer("".join(lines[first:upto]).encode("utf-32-le", "surrogatepass"), np.uint32)
        hashes = np.append(_shingle_hashes(codes), np.uint32(0))
        starts = np.concatenate(([0], np.cumsum(sizes[first : upto - 1])))
        # Each line's shingles, then those that reach into the next line.
        cuts = np.stack((starts, starts + sizes[first:upto] - SHINGLE + 1), axis=1).ravel()
        least = np.empty((upto - first, len(_MULTIPLIERS)), np.uint32)
        for i, by in enumerate(_MULTIPLIERS):
            least[:, i] = np.minimum.reduceat(hashes * by, cuts)[::2]
        bands = np.zeros((upto - first, BANDS), np.uint64)
        for row in range(ROWS):
            bands = (bands ^ least[:, row::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
            bands ^= bands >> np.uint64(29)
        out.append((bands + np.arange(BANDS, dtype=np.uint64)) * np.uint64(0xBF58476D1CE4E5B9))
        first = upto
    return np.concatenate(out).view(np.int64) if out else np.zeros((0, BANDS), np.int64)


@lru_cache(maxsize=256)
def _shingles(line: str) -> frozenset[str]:
    return frozenset(line[i : i + SHINGLE] for i in range(len(line) - SHINGLE + 1))


def similarity(a: str, b: str) -> float:
    """Jaccard similarity of two lines' sets of character shingles."""
    one, two = _shingles(a), _shingles(b)
    common = len(one & two)
    return common / (len(one) + len(two) - common)


def _lines(text: Column, wanted: Callable[[Column], Column]) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), wanted)


def _bitmaps(lines: list[str]) -> np.ndarray:
    """A row of bits for each line, flipped once by each of its different shingles.

    Two rows differ in at most as many bits as shingles are in only one of the lines.
    """
    width = max(6, (4 * max(map(len, lines))).bit_length())
    rows = np.empty((len(lines), 1 << width - 6), np.uint64)
    for row, line in zip(rows, lines):
        codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32)
        places = np.unique(_shingle_hashes(codes)) * np.uint32(0x9E3779B1) >> np.uint32(32 - min(width, 32))
        row[:] = np.packbits((np.bincount(places, minlength=1 << width) & 1).astype(np.uint8)).view(np.uint64)
    return rows


def links_within(lines: list[str], similarity_from: float) -> list[tuple[int, int]]:
    """Places of similar lines, so that links join any two that are similar.

    The links are those of a walk from each line to all similar ones that no
    walk has reached yet. So there are fewer links than lines, and among many
    copies few comparisons. Lines whose bitmaps differ in more places than
    similar lines can have different shingles need no exact comparison.
    """
    if len(lines) == 2:
        return [(0, 1)] if similarity(*lines) >= similarity_from else []
    bits, sizes = _bitmaps(lines), np.array([len(_shingles(line)) for line in lines])
    apart = (1 - similarity_from) / (1 + similarity_from) + 1e-9
    left, bits_left, links, reached = np.arange(len(lines)), bits, [], []
    while len(left):
        if not reached:
            reached.append(int(left[0]))
            left, bits_left = left[1:], bits_left[1:]
        at = reached.pop()
        differ = np.bitwise_count(bits_left ^ bits[at]).sum(axis=1, dtype=np.int64)
        close = np.flatnonzero(differ <= apart * (sizes[left] + sizes[at]))
        found = [i for i in close.tolist() if similarity(lines[at], lines[left[i]]) >= similarity_from]
        if found:
            reached += left[found].tolist()
            links += [(at, i) for i in left[found].tolist()]
            left, bits_left = np.delete(left, found), np.delete(bits_left, found, axis=0)
    return links


def _grouped(bands: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The groups of whole bands, whose rows come sorted by band and line."""

    def numbered(keys: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        mixed = (keys.view(np.uint64) ^ keys.view(np.uint64) >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        numbers = np.add.reduceat(mixed ^ mixed >> np.uint64(29), begins).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(numbers, sizes)), pa.array(keys)], ["group", "key"])

    new = np.ones(len(keys), bool)
    new[1:] = (bands[1:] != bands[:-1]) | (keys[1:] != keys[:-1])
    bands, keys = bands[new], keys[new]
    begins = np.flatnonzero(np.concatenate(([True], bands[1:] != bands[:-1])))
    sizes = np.diff(np.append(begins, len(keys)))
    small = (sizes > 1) & (sizes <= GROUP)
    if small.any():
        yield numbered(keys[np.repeat(small, sizes)], np.cumsum(sizes[small]) - sizes[small], sizes[small])
    for i in np.flatnonzero(sizes > GROUP):
        band = keys[begins[i] : begins[i] + sizes[i]]
        blocks = [band[at : at + GROUP // 2] for at in range(0, len(band), GROUP // 2)]
        for pair in combinations(blocks, 2):
            both = np.concatenate(pair)
            yield numbered(both, np.array([0]), np.array([len(both)]))


def groups_to_compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of lines in which any two lines of a band meet.

    The rows come sorted by band and line; a band may span many batches. Bands
    with the same lines make the same group.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        bands, keys = (np.asarray(batch[name]) for name in ("band", "key"))
        if not len(bands):
            continue
        # The last band may go on in the next batch.
        last = int(np.searchsorted(bands, bands[-1]))
        if last or held and held[0][0][0] != bands[0]:
            held.append((bands[:last], keys[:last]))
            yield from _grouped(*map(np.concatenate, zip(*held)))
            held = []
        held.append((bands[last:], keys[last:]))
    if held:
        yield from _grouped(*map(np.concatenate, zip(*held)))


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def similar_lines(documents: DataFrame, *, similarity_from: float) -> DataFrame:
    """Links ``a``, ``b`` between hashes of similar lines.

    Any two similar lines that agree in a band are joined, directly or over others.
    """

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            lines, keys = [], []
            for text in batch["text"].to_pylist():
                for line in (text or "").split("\n"):
                    if len(line) >= SHINGLE:
                        key = xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), 42)
                        if key not in seen:
                            seen.add(key)
                            lines.append(line)
                            keys.append(key)
            if len(seen) > 1_000_000:
                seen.clear()  # only saves work; repeated rows do no harm
            bands = signature_bands(lines).ravel()
            repeated = np.repeat(np.array(keys, np.uint64).view(np.int64), BANDS)
            for start in range(0, len(bands), 100_000):
                part = slice(start, start + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(bands[part]), pa.array(repeated[part])], ["band", "key"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("group", "key", "line"))))
        links: list[tuple[int, int]] = []
        for _, group in groupby(rows, itemgetter(0)):
            _, keys, lines = zip(*group)
            links += [(keys[a], keys[b]) for a, b in links_within(lines, similarity_from)]
            if len(links) >= 10_000:
                yield _link_batch(links)
                links = []
        yield _link_batch(links)

    bands = documents.select("text").mapInArrow(banded, "band long, key long")
    groups = bands.repartition("band").sortWithinPartitions("band", "key").mapInArrow(groups_to_compare, "group long, key long")
    groups = settle(groups.distinct(), "line-groups")
    long_lines = _lines(F.col("text"), lambda line: F.length(line) >= SHINGLE)
    lines = documents.select(F.explode(long_lines).alias("line"))
    texts = lines.select(F.xxhash64("line").alias("key"), "line").join(groups.select("key").distinct(), "key", "left_semi")
    texts = settle(texts.dropDuplicates(["key"]), "grouped-line-texts")
    met = groups.join(texts, "key").select("group", "key", "line").repartition("group").sortWithinPartitions("group")
    return met.mapInArrow(linked, "a long, b long")


def dedup_lines(documents: DataFrame, *, similarity_from: float = 0.8) -> DataFrame:
    """``documents`` with repeated and nearly repeated lines taken out of ``text``.

    Of each component of lines linked by a similarity of ``similarity_from``
    or more, the first line of the document with the smallest ``doc_id`` stays.
    Lines of fewer than ``SHINGLE`` characters have no shingle to compare; of
    equal ones the first stays. Lines of white space alone separate
    paragraphs and all stay. All rows and columns are returned; a document
    whose lines all stand elsewhere keeps an empty text.

    A null text stays null. Rows with the same ``doc_id`` count as one document,
    so repeated rows stay equal. Rows without an id come last, and those with the
    same text count as one document.
    """
    links = similar_lines(documents, similarity_from=similarity_from)
    groups = components(links)
    # A document is known by its id or, without one, by its text.
    doc_id = F.col("doc_id").cast("long")
    document = [doc_id.isNull().alias("unnamed"), F.coalesce(doc_id, F.xxhash64("text")).alias("doc")]
    filled = _lines(F.col("text"), lambda line: F.ltrim(line, F.lit(" \t\r\f\v")) != "")
    lines = documents.select(*document, F.explode(filled).alias("line"))
    lines = lines.select("unnamed", "doc", F.xxhash64("line").alias("key"))
    grouped = settle(
        lines.join(groups, lines["key"] == groups["node"], "left").select(
            "unnamed", "doc", "key", F.coalesce("root", "key").alias("component")
        ),
        "line-components",
    )
    repeated = grouped.groupBy("component").agg(
        F.min(F.when(~F.col("unnamed"), F.col("doc"))).alias("first_named"),
        F.min(F.when(F.col("unnamed"), F.col("doc"))).alias("first_unnamed"),
        F.count("*").alias("n"),
    )
    # Written first: a component of very many lines can then be split among tasks.
    repeated = settle(repeated.where("n > 1").drop("n"), "repeated-components")
    is_first = F.when(F.col("first_named").isNull(), F.col("doc") == F.col("first_unnamed")).otherwise(
        ~F.col("unnamed") & (F.col("doc") == F.col("first_named"))
    )
    # For each document its lines that stand elsewhere first, and the
    # components of which it keeps one line.
    marks = grouped.join(repeated, "component").select(
        "unnamed", "doc", F.struct("key", F.when(is_first, F.col("component")).alias("keeps")).alias("mark")
    )
    marks = settle(marks.groupBy("unnamed", "doc").agg(F.collect_set("mark").alias("marks")), "repeated-lines")

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                text if text is None or not marks else _without_repeats(text, {m["key"]: m["keeps"] for m in marks})
                for text, marks in zip(batch["text"].to_pylist(), batch["marks"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    def _without_repeats(text: str, marked: dict[int, int | None]) -> str:
        kept, done = [], set()
        for line in text.split("\n"):
            if line:
                key = xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), 42)
                key -= (key >> 63) << 64
                if key in marked:
                    if marked[key] is None or marked[key] in done:
                        continue
                    done.add(marked[key])
            kept.append(line)
        return "\n".join(kept)

    others = [c for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*others).alias("row"), "text", *document)
    joined = rows.join(marks, ["unnamed", "doc"], "left").select("row", "text", "marks")
    schema = joined.select("row", "text").schema
    return joined.mapInArrow(rebuilt, schema).select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns))
