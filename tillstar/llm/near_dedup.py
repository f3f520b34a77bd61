"""Near-duplicate documents by SimHash.

A 64-bit fingerprint is cut into segments, and the counts of set bits in the
segments place it in a grid. Fingerprints that differ in ``d`` bits lie at
most ``d`` steps apart there, so only those that meet in the grid are verified
bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import components
from tillstar.llm.scratch import settle
from tillstar.llm.words import utf8_values

SEED = 42
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 16
#: Bits in a segment of the grid; its count of 0 to 2 takes the same two bits.
SEGMENT_BITS = 2
#: Fingerprints in a cell of the grid up to which all its pairs are compared.
CROWDED = 16


def simhash(text: bytes, shingle: int = 3) -> int:
    """A bit is set if it is set in over half the hashes of the text's shingles.

    Shingles are runs of ``shingle`` words joined by a space, A-Z lower-cased,
    words being what ASCII white space separates. Fewer words are one shingle;
    no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    stops = (ends[shingle - 1 :] - 1).tolist() if len(words) >= shingle else [len(line)]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for first in range(0, n, BLOCK):
        hashes = np.array(
            [digest(line[a:b], SEED) for a, b in zip(starts[first : first + BLOCK], stops[first : first + BLOCK])],
            ">u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(documents: DataFrame, *, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``fingerprint``, a signed long, of each row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(text, shingle) for text in utf8_values(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(values.view(np.int64))],
                ["doc_id", "text_key", "fingerprint"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(hashed, "doc_id long, text_key long, fingerprint long")


def _bit_counts(value: Column) -> Column:
    """The counts of set bits in the 2-bit segments: 00 for none, 01 for one, 11 for two.

    Written like this, two vectors of counts differ in as many bits as their
    Manhattan distance.
    """
    lower = F.lit(0x5555555555555555)
    upper = F.shiftrightunsigned(value, 1)
    some, both = value.bitwiseOR(upper).bitwiseAND(lower), value.bitwiseAND(upper).bitwiseAND(lower)
    return some.bitwiseOR(F.shiftleft(both, 1))


def _grid_cells(counts: Column) -> Column:
    """The cell of a vector of counts and all cells one step away."""
    cells = [counts]
    for at in range(0, 64, SEGMENT_BITS):
        count = F.shiftrightunsigned(counts, at).bitwiseAND(F.lit(3))
        one, two = (F.shiftleft(F.lit(bit).cast("long"), at) for bit in (1, 2))
        cells.append(F.when(count != 3, counts.bitwiseXOR(one)))
        cells.append(F.when(count != 0, counts.bitwiseXOR(two)))
    return F.array_compact(F.array(*cells))


def _bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most two bits apart.

    ``prints`` has distinct ``fingerprint`` values. Two fingerprints at most two
    bits apart have vectors of counts at most two steps apart, and these have a
    cell within one step of both. Fingerprints that meet in a cell are compared
    by the distance of their counts, then bit by bit. Those of crowded cells
    are linked without pairs, see ``_crowded_links``.
    """
    # The table is small before the explosion, and would be read by few tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = prints.repartition(tasks, "fingerprint").select(
        "fingerprint", F.explode_outer(_grid_cells(_bit_counts(F.col("fingerprint")))).alias("cell")
    )
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    met = settle(cells.join(shared.hint("merge"), "cell").select("cell", "n", "fingerprint"), "grid-meetings")
    few = met.where(F.col("n") <= CROWDED).select("cell", "fingerprint")
    a, b = F.col("a"), F.col("b")
    pairs = few.withColumnRenamed("fingerprint", "a").join(few.withColumnRenamed("fingerprint", "b"), "cell").where(a > b)
    close = pairs.where(_bits_apart(_bit_counts(a), _bit_counts(b)) <= 2).where(_bits_apart(a, b) <= 2).select("a", "b")
    return close.unionAll(_crowded_links(met.where(F.col("n") > CROWDED).select("fingerprint").distinct())).distinct()


def _crowded_links(prints: DataFrame) -> DataFrame:
    """The same links within large groups, at most 65 for each fingerprint.

    Two fingerprints at most two bits apart have a 64-bit value within one bit
    of both, and all that share such a value are within two bits of each other.
    Each is linked to the least of them, so no link is lost.
    """
    prints = settle(prints, "crowded-fingerprints")
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    values = prints.select(
        "fingerprint", F.explode(flips).alias("flip")
    ).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    least = values.groupBy("value").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("most"))
    # The planner takes these for as small as the table before the explosion.
    meeting = least.where("b < most").select("value", "b").hint("merge")
    return values.join(meeting, "value").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b")


def near_duplicates(documents: DataFrame, *, shingle: int = 3) -> DataFrame:
    """The group of each document among those linked by fingerprints.

    ``documents`` has ``doc_id`` and ``text``. Fingerprints link at two or
    fewer differing bits. The result has a row for each input row: ``doc_id``,
    ``fingerprint`` as 16 hexadecimal digits, ``component_id``, the smallest
    ``doc_id`` that can be reached over links, ``root``, the group's number, and
    ``text_key``, a hash of the text.

    Null and empty texts have fingerprint zero and are linked like any other.
    A null ``doc_id`` is never the smallest; a group with null ids alone has a
    null ``component_id``. Other columns are ignored.
    """
    of_rows = settle(fingerprints(documents, shingle=shingle), "fingerprints")
    prints = settle(of_rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = components(near_links(prints.select("fingerprint")))
    rooted = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    of_print = settle(rooted.join(ids, "root").select("fingerprint", "root", "component_id"), "groups")
    return of_rows.join(of_print, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "root",
        "text_key",
    )


def drop_near_duplicates(documents: DataFrame, *, shingle: int = 3) -> DataFrame:
    """One document of each group, that with the smallest id, with all its columns.

    Of repeated rows one stays, and so does one row of a group that has only
    null ids.
    """
    groups = near_duplicates(documents, shingle=shingle)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    by_row = groups.groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("n"))
    kept = by_row.groupBy("root").agg(
        first, F.min_by("n", F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("n")
    )
    kept = settle(
        kept.select(F.col("first.doc_id").alias("k_id"), F.col("first.text_key").alias("k_key"), "n"), "kept-documents"
    )
    rows = documents.select(
        F.struct(*documents.columns).alias("row"),
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("key"),
    )
    same = F.col("id").eqNullSafe(F.col("k_id")) & (F.col("key") == F.col("k_key"))
    single = rows.join(kept.where("n = 1"), same, "left_semi")
    if not kept.where("n > 1").take(1):
        return single.select("row.*")
    repeated = rows.join(kept.where("n > 1"), same, "left_semi").dropDuplicates(["id", "key"])
    return single.unionAll(repeated).select("row.*")
