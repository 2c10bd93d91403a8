from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from centroidal.llm import repeated_spans
from centroidal.llm.repeated_spans import PART_BYTES, PASSAGE, remove_repeated_passages


def brute_force(rows):
    """Removed runs and kept bytes per row, by listing every 50-byte string."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, data in texts:
        for at in range(len(data) - PASSAGE + 1):
            string = data[at : at + PASSAGE]
            rank = float("inf") if i is None else i
            first[string] = min(first.get(string, rank), rank)
    out = []
    for i, data in texts:
        gone = bytearray(len(data))
        rank = float("inf") if i is None else i
        for at in range(len(data) - PASSAGE + 1):
            if first[data[at : at + PASSAGE]] < rank:
                gone[at : at + PASSAGE] = b"\1" * PASSAGE
        runs, at = [], 0
        while (begin := gone.find(1, at)) >= 0:
            at = gone.find(0, begin)
            at = len(data) if at < 0 else at
            runs.append((begin, at))
        out.append((i, len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g), tuple(runs)))
    return sorted(out, key=repr)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    got = remove_repeated_passages(docs, **options).collect()
    return sorted(((r.doc_id, r.n_bytes, bytes(r.kept), tuple((x.begin, x.end) for x in r.removed)) for r in got), key=repr)


def test_matches_brute_force_on_mixed_texts(spark):
    draw = random.Random(5)

    def noise(n, letters="abcdefgh é"):
        return "".join(draw.choice(letters) for _ in range(n))

    shared = [noise(n) for n in (49, 50, 51, 60, 90, 300)]
    rows = [(None, None), (3, ""), (4, shared[2]), (4, shared[2]), (None, shared[3] + "end")]
    rows += [(10, "a" * 200), (11, "b" + "a" * 120 + "b"), (12, "ab" * 80), (13, "x" + "ab" * 60)]
    for i in range(20, 80):
        parts = [noise(draw.randrange(60)) + draw.choice(shared)[draw.randrange(3) :] for _ in range(draw.randrange(4))]
        rows.append((i, "".join(parts) + noise(draw.randrange(80))))
    rows += [(i + 100, t) for i, t in rows[20:30]]
    expected = brute_force(rows)
    assert found(spark, rows) == expected
    assert found(spark, rows, crowded=2) == expected


def test_very_long_text_is_treated_whole(spark):
    draw = random.Random(6)
    long = "".join(draw.choice("abcdefghijklmnop ") for _ in range(2 * PART_BYTES + 1000))
    cuts = [0, PART_BYTES - 30, 2 * PART_BYTES - 25, len(long) - 50]
    rows = [(1, " ".join(long[c : c + 50] for c in cuts)), (2, long)]
    got = found(spark, rows)
    assert [r[3] for r in got if r[0] == 2] == [tuple((c, c + 50) for c in cuts)]


def test_empty_table(spark):
    assert found(spark, []) == []


def test_footer_in_every_document_fills_no_bucket():
    """The fullest bucket holds a small share of the keys, however many documents end alike."""
    draw = random.Random(7)
    footer = b" | all rights reserved, see the imprint "
    texts = [draw.randbytes(60) + footer + draw.randbytes(60) for _ in range(4000)]
    buckets, sent = 50, []
    chunks = [repeated_spans.Chunk.parse(pa.table({"id": range(i, i + 500), "text": texts[i : i + 500]})) for i in range(0, 4000, 500)]

    def ask(tables):
        asked = pa.concat_tables(tables)
        sent.append(asked)
        keys = sorted(set(zip(asked["kind"].to_pylist(), asked["bucket"].to_pylist(), strict=True)))
        rows = asked.to_pylist()
        parts = [pa.Table.from_pylist([r for r in rows if (r["kind"], r["bucket"]) == key], asked.schema) for key in keys]
        return pa.concat_tables([repeated_spans._judge(part, 100) for part in parts])

    told = ask([repeated_spans._ask_about_phrases(n, chunk, buckets) for n, chunk in enumerate(chunks)]).to_pylist()
    own = [pa.Table.from_pylist([r for r in told if r["chunk"] == n]) for n in range(len(chunks))]
    answers = [repeated_spans.Answers(chunk, verdicts, buckets) for chunk, verdicts in zip(chunks, own, strict=True)]
    assert sum(len(a.spread) for a in answers) >= 4000
    ask([a.ask_about_strings(n) for n, a in enumerate(answers)])
    load = Counter()
    for row in pa.concat_tables(sent).to_pylist():
        load[row["kind"], row["bucket"]] += len(row["ids"]) // 8
    for kind in {kind for kind, _ in load}:
        sizes = [n for (k, _), n in load.items() if k == kind]
        assert max(sizes) < max(3 * sum(sizes) / len(sizes), 100)
