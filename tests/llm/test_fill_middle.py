"""Fill-in-the-middle texts against the definition. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from tillstar.llm import fill_middle


def expected(doc_id, text, seed, percent=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_match_the_definition(spark, monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "é", "\n", "😀", "long word ", "\r", "<", "P>"], k=rng.randint(1, 400))) for _ in range(120)]
    texts += [None, "", "\n", "\n\n", "no end", "has <M> in it", "x" * 200_000 + "\n" + "é" * 100_000 + "\nlast", "line\n" * 60_000]
    rows = [*enumerate(texts), (None, "a\nb\nc"), (3, texts[3])]
    documents = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, form string, lines int")
    for options in ({"seed": 7}, {"seed": 8, "percent": 60, "suffix_first_percent": 10}):
        found = fill_middle.fill_in_middle(documents, **options)
        found = found.withColumn("restored", fill_middle.restored(F.col("output"), F.col("form"))).collect()
        wanted = [(i, *expected(i, text, *options.values()), text or "") for i, text in rows]
        got = [(*row[:6], row["restored"]) for row in found]
        assert sorted(got, key=repr) == sorted(wanted, key=repr)
        assert all(row["output_sha256"] == hashlib.sha256(row["output"].encode()).hexdigest() for row in found)


def test_frames_open_alone():
    text = "ab\néé\n\n😀 tail".encode()
    n, chars = text.count(b"\n") + 1, len(text.decode())
    for size in (1, 2, 5, 100):
        framed = fill_middle.FramedText(fill_middle.frames(text, size), n, chars)
        places = [framed.after(i) for i in range(n + 1)]
        lines = re.findall(rb"[^\n]*\n|[^\n]+", text)
        assert [b"".join(framed.between(a, b)) for a, b in zip(places, places[1:])] == lines


def test_no_documents(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
