"""Benchmark passages in documents, found by winnowed word fingerprints.

Every run of ``gram`` words is hashed, and of each ``window`` consecutive
words only the smallest such hash is kept, for documents and benchmark items
alike. Two texts that share ``window`` words therefore share a kept hash. The
fingerprints are joined, and each meeting is extended to the windows around
it, whose words are compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.scratch import settle
from tillstar.llm.words import word_array

#: A fingerprint is a long: hash bits above, the position in the text below.
POSITION_BITS = 28
HASH_MASK = (1 << 35) - 1
#: Benchmark words that are broadcast at a time; a larger benchmark takes more passes.
WORDS_PER_PASS = 500_000


def _shifted(name: str, by: int) -> Column:
    return F.slice(F.col(name), F.lit(by + 1), F.greatest(F.size(name) - by, F.lit(0)))


def _gram_hashes(df: DataFrame, words: str, gram: int, to: str) -> DataFrame:
    """Add ``to``: a hash of every ``gram`` consecutive words, by doubling.

    Each step is a column of its own so that no array is computed twice.
    """
    df = df.withColumn("_power", F.transform(words, lambda w: F.xxhash64(w)))
    size, width, left = 1, 0, gram
    while left:
        if left & 1:
            if width:
                df = df.withColumn("_have", F.zip_with("_have", _shifted("_power", width), lambda a, b: F.xxhash64(a, b)))
            else:
                df = df.withColumn("_have", F.col("_power"))
            width += size
        left >>= 1
        if left:
            df = df.withColumn("_power", F.zip_with("_power", _shifted("_power", size), lambda a, b: F.xxhash64(a, b)))
            size *= 2
    whole = F.slice("_have", F.lit(1), F.greatest(F.size(words) - (gram - 1), F.lit(0)))
    return df.withColumn(to, whole).drop("_power", "_have")


def _winnow(df: DataFrame, words: str, gram: int, window: int, to: str) -> DataFrame:
    """Add ``to``: the kept fingerprints of a text for one gram and window length."""
    df = _gram_hashes(df, words, gram, "_least")
    df = df.withColumn(
        "_least",
        F.transform(
            "_least",
            lambda h, i: F.shiftleft(h.bitwiseAND(F.lit(HASH_MASK)), POSITION_BITS).bitwiseOR(i.cast("long")),
        ),
    )
    span, have = window - gram + 1, 1
    while have < span:
        step = min(have, span - have)
        df = df.withColumn("_least", F.zip_with("_least", _shifted("_least", step), lambda a, b: F.least(a, b)))
        have += step
    return df.withColumn(to, F.array_distinct("_least")).drop("_least")


def _tagged(kept: str, kind: int) -> Column:
    return F.transform(kept, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("v")))


def _fingerprints(df: DataFrame, words: str, classes: list[tuple[int, int, int]]) -> DataFrame:
    """One row for each kept fingerprint: ``kind`` (its class), ``hash`` and ``at``."""
    for kind, gram, window in classes:
        df = _winnow(df, words, gram, window, f"_kept{kind}")
    tagged = [_tagged(f"_kept{kind}", kind) for kind, _, _ in classes]
    marks = F.concat(F.array(F.struct(F.lit(-1).alias("kind"), F.lit(0).cast("long").alias("v"))), *tagged)
    df = df.withColumn("_marks", marks).drop(*(f"_kept{kind}" for kind, _, _ in classes))
    kept = [c for c in df.columns if c != "_marks"]
    # The first mark, of kind -1, stands for the text itself, so no array is
    # empty; the outer form keeps the planner from testing that by computing
    # every array a second time below.
    return df.select(*kept, F.explode_outer("_marks").alias("_mark")).select(
        *kept,
        F.col("_mark.kind").alias("kind"),
        F.shiftrightunsigned(F.col("_mark.v"), POSITION_BITS).alias("hash"),
        F.col("_mark.v").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int").alias("at"),
    )


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    gram: int = 5,
    words_per_pass: int = WORDS_PER_PASS,
) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. A passage is ``window`` consecutive words of an item, or all
    words of a shorter item. The result has one row for each document row:
    ``doc_id``, ``text_key`` (hash of the text), ``n_words``, ``n_hit``,
    ``item_ids`` (sorted as strings) and ``contaminated``.

    Null and empty texts have no words and are never hit; items without words
    match nothing; null ids are kept. Repeated rows each get a row. Other
    columns are ignored.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), word_array(F.col("text")).alias("item_words")
    ).where(F.size("item_words") > 0)
    items = settle(items.distinct(), "benchmark-words")
    lengths = items.agg(
        F.collect_set(F.least(F.size("item_words"), F.lit(window))).alias("sizes"),
        F.coalesce(F.sum(F.size("item_words")), F.lit(0)).alias("n"),
    ).first()
    # An item shorter than the window is one passage: its only gram is itself.
    classes = [(size, min(gram, size) if size == window else size, size) for size in sorted(lengths["sizes"])]
    passes = max(1, -(-lengths["n"] // words_per_pass))

    texts = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        word_array(F.col("text")).alias("words"),
    )
    marks = _fingerprints(texts, "words", classes)
    hits = reduce(
        DataFrame.unionAll,
        [
            _hits(marks, items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n), classes, first=n == 0)
            for n in range(passes)
        ],
    )
    grouped = hits.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.count_if("is_document").alias("copies"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))).alias("n"),
            F.greatest(span["end"], done["end"]).alias("end"),
        ),
        lambda done: done["n"].cast("long"),
    )
    return (
        grouped.withColumn("n_hit", covered)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("doc_id", "text_key", "n_words", "n_hit", "item_ids", (F.col("n_hit") > 0).alias("contaminated"))
    )


def _hits(marks: DataFrame, items: DataFrame, classes: list[tuple[int, int, int]], first: bool) -> DataFrame:
    """Matching windows of one pass, and in the first pass a row for each document."""
    known = _fingerprints(items, "item_words", classes).where(
        (F.col("kind") == F.least(F.size("item_words"), F.lit(classes[-1][2]))) if classes else F.lit(False)
    )
    grams = F.create_map(*(F.lit(v) for kind, gram, _ in classes for v in (kind, gram))) if classes else None
    # The words an extended hit can reach on either side of the shared gram.
    reach = F.col("kind") - (grams[F.col("kind")] if classes else F.lit(0))
    start = F.greatest(F.col("at") - reach, F.lit(0))
    last = F.least(F.col("at"), F.size("item_words") - F.col("kind"))
    known = known.select(
        F.col("kind").alias("k_kind"),
        F.col("hash").alias("k_hash"),
        "item_id",
        (F.col("at") - start).alias("back"),
        (last - start).alias("more"),
        F.slice("item_words", start + 1, last - start + F.col("kind")).alias("around"),
    )
    met = marks.join(
        F.broadcast(known), (marks["kind"] == known["k_kind"]) & (marks["hash"] == known["k_hash"]), "left"
    ).where(F.col("k_kind").isNotNull() | ((F.col("kind") == -1) if first else F.lit(False)))
    # Written out for each window around the gram, without a lambda, this stays
    # in one generated loop with the join: no match copies its whole document.
    start = F.col("at") - F.col("back")
    n_windows = 1 + max((window - gram for _, gram, window in classes), default=0)
    starts = F.array(
        *(
            F.when(
                (F.col("more") >= i)
                & (start + i >= 0)
                & (
                    F.slice("words", F.greatest(start + i, F.lit(0)) + 1, F.greatest("kind", F.lit(0)))
                    == F.slice("around", F.lit(i + 1), F.greatest("kind", F.lit(0)))
                ),
                start + i,
            )
            for i in range(n_windows)
        )
    )
    rows = met.select(
        "doc_id",
        "text_key",
        F.size("words").cast("long").alias("n_words"),
        (F.col("kind") == -1).alias("is_document"),
        "kind",
        "item_id",
        F.when(F.col("kind") >= 0, starts).alias("starts"),
    )
    found = rows.select(
        "doc_id", "text_key", "n_words", "is_document", "kind", "item_id", F.explode_outer("starts").alias("start")
    ).where(F.col("is_document") | F.col("start").isNotNull())
    span = F.struct(F.col("start"), (F.col("start") + F.col("kind")).alias("end"))
    return found.select(
        "doc_id",
        "text_key",
        "n_words",
        "is_document",
        "item_id",
        F.when(F.col("start").isNotNull(), span).alias("span"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, *, window: int = 10) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    found = find_passages(documents, benchmark, window=window).where("contaminated")
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    rows = documents.select(
        F.struct(*documents.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key")
    )
    return rows.join(
        found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left_anti"
    ).select("row.*")
