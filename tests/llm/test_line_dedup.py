"""Line dedup against comparing all lines with each other. All lines are made up for the tests."""

from __future__ import annotations

import random

from tillstar.llm.line_dedup import SHINGLE, dedup_lines


def shingles(line):
    return {line[i : i + SHINGLE] for i in range(len(line) - SHINGLE + 1)}


def kept(documents, similarity_from=0.8):
    """Texts that keep the first line of each component of similar lines."""
    lines = sorted({line for _, text in documents for line in text.split("\n") if line.strip()})
    sets, root = {line: shingles(line) for line in lines}, {line: line for line in lines}

    def find(line):
        while root[line] != line:
            line = root[line]
        return line

    for i, a in enumerate(lines):
        for b in lines[:i]:
            if sets[a] and len(sets[a] & sets[b]) >= similarity_from * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    seen, out = set(), {}
    for doc_id, text in sorted(documents):
        out[doc_id] = []
        for line in text.split("\n"):
            if not line.strip() or find(line) not in seen:
                out[doc_id].append(line)
                seen.add(find(line) if line.strip() else None)
    return {doc_id: "\n".join(lines) for doc_id, lines in out.items()}


def test_first_of_similar_lines_stays(spark):
    rng = random.Random(6)
    known = ["".join(rng.choices("abcdefgh ", k=rng.choice([3, 9, 12, 15, 40, 90]))) for _ in range(60)]
    documents = []
    for i in range(80):
        lines = [rng.choice(known) for _ in range(4)]
        lines[0] += rng.choice(["", "x", "yz"])
        documents.append((i, "\n".join([*lines, ""])))
    documents += [(90, "-" * 9 + "\n" + "-" * 14), (91, "abcdefghijkl\nabcdefghijklm"), (92, "")]
    found = dedup_lines(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    # Banding misses one in a hundred pairs that are just alike enough; these here it finds.
    assert {row["doc_id"]: row["text"] for row in found} == kept(documents)
