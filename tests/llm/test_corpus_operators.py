"""Corpus operators against brute force, round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.conftest import sample
from tillstar.llm import (
    components,
    decontaminate,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
    page_text,
    piecewise,
    quality,
    toxicity,
    warc,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENT = "doc_id long, text string, lang string, source string, row string, n_words string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def documents(spark, texts):
    """Rows with ids from 0, odd ones among them, and columns that clash with inner names."""
    rows = [(i, text, "en", "a" if i % 3 else None, "r", "w") for i, text in enumerate(texts)]
    rows += [(None, "no id here", None, None, None, None), (500, None, "en", "b", "r", "w"), (501, "", "en", "b", "r", "w")]
    return spark.createDataFrame(rows + [rows[0], rows[0]], DOCUMENT)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    known = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(300)]
    return [" ".join(rng.choices(known, k=rng.randint(1, 90))) + "." for _ in range(60)]


def test_benchmark_passages_match_brute_force(spark, prose):
    items = [(1, prose[3]), (2, " ".join(prose[4].split()[:4])), (3, None), (4, " ,"), (5, prose[3]), (None, "x y")]
    texts = prose + [prose[0] + " " + prose[3].upper() + " " + prose[1], "the " * 30, "in x y only"]
    docs = documents(spark, texts)
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + min(10, len(w))]), set()).add(item)

    def expected(text):
        w, hit, found = words(text), set(), set()
        for size in {len(g) for g in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        return len(w), len(hit), sorted(str(i) for i in found if i is not None)

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(str((r.doc_id, *expected(r.text))) for r in docs.collect())
    for per_pass in (500_000, 30):
        got = decontaminate.find_passages(docs, benchmark, words_per_pass=per_pass).collect()
        assert sorted(str((r.doc_id, r.n_words, r.n_hit, r.item_ids)) for r in got) == want
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == sum(" 0, []" in row for row in want)
    assert decontaminate.find_passages(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_license_names_and_edited_notices(spark):
    docs = documents(spark, ["Under the MIT License, mit LICENSE", "Redistribution and use in sourse and binary form", "admit license"])
    out = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (out[0].n_base, out[0].first_word, out[0].last_word, out[0].base_labels, out[0].n_words) == (2, 2, 4, "mit", 6)
    assert out[1].labels == "bsd" and out[1].base_labels == "" and 0.8 < out[1].score < 1
    assert out[2].n_base == 0 and out[500].score == 0 and out[501].n_words == 0


def test_archives_give_back_every_page(spark, workdir):
    long = "<p>é" + "x" * 200
    rows = [(4, "http://b.org/2", long), (2, "http://a.org/1", long), (3, None, "short"), (5, "http://a.org/1", "short")]
    rows += [(6, "http://c.org", None), (None, "bad\r\nurl", "WARC/1.1\r\n\r\n" * 20), (2, "http://a.org/1", long)]
    out = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = sorted((str(i), hashlib.sha256((h or "").encode()).hexdigest(), len((h or "").encode())) for i, _, h in rows)
    assert sorted((str(r.page_id), r.payload_digest, r.payload_bytes) for r in out) == want
    assert {(r.page_id, r.refers_to) for r in out if r.record_type == "revisit"} == {(4, 2)}
    assert [r.url_key for r in out] == sorted(r.url_key for r in out)
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_loser_tree_merges_like_a_sort():
    rng = random.Random(2)
    for n in (0, 1, 2, 3, 7):
        runs = [[{"url_key": str(rng.randrange(9)), "captured_at": "", "page_id": 0} for _ in range(rng.randrange(6))] for _ in range(n)]
        runs = [sorted(run, key=lambda r: r["url_key"]) for run in runs]
        merged = [r["url_key"] for r in warc.merge_runs(runs)]
        assert merged == sorted(r["url_key"] for run in runs for r in run)


def test_piecewise_fingerprints_of_spliced_texts(spark, prose):
    docs = documents(spark, prose)
    out = piecewise.fingerprint_edits(docs, ranges=4).collect()
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = []
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        want.append((str(doc_id), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in out) == sorted(want)
    assert np.mean([r.near_edited > r.near_next for r in out if r.n_chars > 100]) > 0.9
    long = " ".join(prose).encode()
    assert piecewise.likeness(piecewise.fingerprint(long), piecewise.fingerprint(long[:900] + b"!" + long[900:])) > 0.8


def test_mixture_reaches_target_shares(spark):
    rows = [(i, "t" * 50, "big" if i % 10 else "small", "kept") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")
    out = mixing.mix_sources(docs, targets={"big": 1, "small": 1})
    counts = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert abs(counts["small"] - 10_000) < 500 and abs(counts["big"] - 10_000) < 500
    of_small = [r["count"] for r in out.where("source = 'small'").groupBy("doc_id").count().collect()]
    assert abs(np.var(of_small + [0] * (2000 - len(of_small))) - 5) < 0.6  # a Poisson variable's variance is its mean
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    root = {n: n for link in links for n in link}
    for _ in range(300):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: root[n] for n in linked}


def test_near_duplicates_match_all_pairs(spark, prose):
    texts = prose + [t + " end" for t in prose[:20]] + prose[:5] + ["A  b\tc", "a b c"]
    docs = documents(spark, texts)

    def plain(text):
        w = (text or "").translate(LOWER).split()
        grams = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, plain(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for _ in range(10):
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    got = near_dedup.near_duplicates(docs).collect()
    want = sorted(str((r[0], f"{r[1]:016x}", least[g])) for r, g in zip(rows, group))
    assert sorted(str((r.doc_id, r.fingerprint, r.component_id)) for r in got) == want
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.count() == len(set(group)) and kept.columns == docs.columns


@pytest.mark.parametrize("crowded", [near_dedup.CROWDED, 2, 1])
def test_exact_links_of_close_fingerprints(spark, monkeypatch, crowded):
    monkeypatch.setattr(near_dedup, "CROWDED", crowded)
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(30)]
    values = base + [b ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for b in base] + [0, 1 << 63, (1 << 64) - 1]
    signed = sorted({v - (v >> 63 << 64) for v in values})
    links = near_dedup.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    linked = {v for link in links for v in link}
    near = {a for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert linked == near


def test_lines_near_an_earlier_one_go(spark, prose):
    line = "the quick brown fox jumps over the lazy dog while seven wizards watch from the old stone bridge at dawn"
    docs = documents(spark, [f"{line}\nfirst of its kind here\nok", f"ok\n{line.replace('dawn', 'dusk')}", line, f"{line}\n{line}"])
    out = line_dedup.dedup_lines(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    text = {r.doc_id: r.text for r in out.collect()}
    assert text[0] == f"{line}\nfirst of its kind here\nok"
    assert (text[1], text[2], text[3], text[500], text[501]) == ("", "", "", None, "")
    edited = [t.replace(" ", " q ", 1) for t in prose if len(t) > 100]
    pairs = [(a, b) for a, b in zip((t for t in prose if len(t) > 100), edited) if line_dedup.similarity(a, b) >= 0.8]
    bands = [line_dedup.signature_bands(list(side)) for side in zip(*pairs)]
    assert (bands[0] == bands[1]).any(axis=1).mean() > 0.95


def test_equal_short_lines_stay_once(spark):
    texts = ["你好，世界。\n\nyes\nyes", "no\n \t\r\n\n你好，世界。\nyes!", "yes\n\nno"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert out == {0: "你好，世界。\n\nyes", 1: "no\n \t\r\n\nyes!", 2: ""}


def test_documents_without_id_share_no_lines(spark):
    rows = [(None, "only they have this line\none"), (None, "only they have this line\ntwo"), (7, "seven"), (None, "seven\nthree")]
    out = [r.text for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted("\n".join(out).split("\n")) == ["one", "only they have this line", "seven", "three", "two"]


def test_similar_lines_of_a_large_template_are_all_linked(spark):
    rng = random.Random(6)
    template = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=150))
    lines = []
    for _ in range(400):
        line = template + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=26))
        lines += [line, line[:-12] + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12))]
    bands = line_dedup.signature_bands(lines)
    alike = [i for i in range(0, len(lines), 2) if line_dedup.similarity(lines[i], lines[i + 1]) >= 0.8]
    met = {i for i in alike if (bands[i] == bands[i + 1]).any()}
    assert len(met) > 350 and line_dedup.similarity(lines[0], lines[2]) < 0.8
    keys = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    keys = [key - (key >> 63 << 64) for key in keys]
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    links = line_dedup.similar_lines(docs, similarity_from=0.8)
    root = {r.node: r.root for r in components.components(links).collect()}
    assert all(root.get(keys[i], i) == root.get(keys[i + 1]) for i in met)
    assert all(line_dedup.similarity(*(lines[keys.index(k)] for k in link)) >= 0.8 for link in links.collect())


def test_any_two_lines_of_a_band_meet_in_a_group(monkeypatch):
    monkeypatch.setattr(line_dedup, "GROUP", 6)
    sizes = [1, 2, 6, 7, 20, 1, 3]
    rows = [(band, 100 * band + i) for band, n in enumerate(sizes) for i in range(n) for _ in range(1 + i % 2)]
    for step in (1, 4, 100):
        batches = [
            pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[at : at + step])], ["band", "key"])
            for at in range(0, len(rows), step)
        ]
        groups = {}
        for batch in line_dedup.groups_to_compare(iter(batches)):
            for row in batch.to_pylist():
                groups.setdefault(row["group"], []).append(row["key"])
        assert max(map(len, groups.values())) == 6
        met = {pair for keys in groups.values() for pair in itertools.combinations(sorted(keys), 2)}
        assert met == {(a, b) for band, a in rows for other, b in rows if band == other and a < b}


def test_article_text_without_template(spark):
    share = "<div><ul><li>Send this on</li></ul></div>"
    page = (
        "<html><head><title>T</title></head><body><nav>Menu</nav><header>Site</header><article><h1>Head &amp; {i}</h1>"
        "<p>One  <b>two</b><br>three {i}<p>Same words everywhere{share}<div class='comments'>Nice!</div></article>"
        "<aside>Side</aside><footer>Foot</footer><script>x('</p>')</script>"
    )
    rows = [(i, f"http://a.org/{i}", page.format(i=i, share=share)) for i in range(12)] + [(90, None, None), (91, "x", "<p>a<")]
    out = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[3] == "Head & 3\nOne two three 3\nSame words everywhere"
    assert out[90] == "" and out[91].startswith("a")


def test_template_is_a_share_of_the_hosts_pages(spark):
    quoted, box = "<table><tr><td>Quoted</table>", "<div>On every page</div>"
    rows = [(i, f"http://large.org/{i}", f"<p>Long text of page {i}{quoted if i < 12 else ''}") for i in range(80)]
    rows += [(100 + i, f"http://small.org/{i}", f"<p>Long text of page {i}{box}") for i in range(4)]
    out = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[3] == "Long text of page 3\nQuoted"
    assert out[101] == "Long text of page 1"


def test_template_goes_from_pages_shorter_than_it(spark):
    box = "<div>About this site and the people who write it</div>"
    texts = [f"Page {i} has a text that is quite a bit longer than the box beside it" for i in range(5)] + ["Short"]
    rows = [(i, f"http://a.org/{i}", f"<p>{text}{box}") for i, text in enumerate(texts)]
    # An article with changing surroundings is not template.
    rows += [(10 + i, f"http://b.org/{i}", f"<div>{texts[0]}</div><p>Seen {i} times") for i in range(5)]
    out = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [out[i] for i in range(6)] == texts
    assert out[12] == f"{texts[0]}\nSeen 2 times"


@pytest.mark.parametrize(("model", "label"), [(toxicity, "toxic"), (quality, "quality")])
def test_held_out_labels(spark, model, label):
    docs, labels = (spark.read.parquet(os.path.join(sample("sf0.1"), f"{t}.parquet")) for t in ("documents", "labels"))
    score = toxicity.score_toxicity if model is toxicity else quality.score_quality
    scored = score(docs, model.train(docs, labels)).where("held_out").join(labels, "doc_id").where(f"{label} is not null")
    right = scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right > 0.95
    odd = documents(spark, ["word"])
    assert score(odd, model.train(odd, labels.limit(0))).where("score between 0 and 1").count() == odd.count()
