"""All stages of the corpus pipeline on a small corpus. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tillstar.llm.scratch import settle


def test_stages_drop_what_they_should_and_nothing_else(spark, workdir):
    rng = random.Random(12)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))

    clean = {i: prose(80) for i in range(60)}
    toxic = {100 + i: f"{prose(30)} zounderhead {prose(5)} zounderhead {prose(30)}" for i in range(40)}
    passage, line = prose(14), prose(12)
    clean[1] += "\n" + line
    changed = {200: clean[2], 201: f"{prose(40)} {passage} {prose(40)}", 202: prose(60) + "\n" + line}
    texts = clean | toxic | changed
    rows = [(i, text, "en", "web" if i % 3 else "books") for i, text in texts.items()]
    rows += [(300, None, None, None), (301, "", "en", "web")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{workdir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = settle(stage(spark, docs, workdir), "stage")
        kept[name] = {row["doc_id"]: row["text"] for row in docs.collect()}
        assert name == "mixing" or docs.columns == columns
    everything = set(texts) | {300, 301}
    assert set(kept["toxicity"]) == everything - set(toxic)
    # Every line stays in the first document that has it.
    lines = kept["line dedup"]
    assert set(lines) == everything - set(toxic)
    assert (lines[1], lines[202], lines[200]) == (clean[1], changed[202].split("\n")[0], "")
    # Texts without words are copies of each other.
    assert set(kept["near dedup"]) == set(clean) | {201, 202, 200}
    assert set(kept["decontamination"]) == set(clean) | {202, 200}
    assert set(kept["mixing"]) <= set(kept["decontamination"]) and len(kept["mixing"]) > 20
