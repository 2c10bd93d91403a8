from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa

from centroidal.llm import text_search
from centroidal.llm.text_search import K1, B, search_documents, words_of


def brute_force(docs, queries, k):
    texts = {i: Counter(words_of(t)) for i, t in docs}
    holding = Counter(w for c in texts.values() for w in c)
    mean = sum(sum(c.values()) for c in texts.values()) / len(texts)
    out = []
    for q, query in queries:
        scores = {}
        for i, c in texts.items():
            size = sum(c.values())
            for w, times in Counter(words_of(query)).items():
                if c[w]:
                    n = holding[w]
                    idf = math.log(1 + (len(texts) - n + 0.5) / (n + 0.5))
                    scores[i] = scores.get(i, 0) + times * idf * c[w] * (K1 + 1) / (c[w] + K1 * (1 - B + B * size / mean))
        ranked = sorted(scores.items(), key=lambda s: (-round(s[1], 9), s[0]))[:k]
        out += [(q, r, i, round(s, 6)) for r, (i, s) in enumerate(ranked, 1)]
    return sorted(out)


def test_matches_scores_of_all_documents(spark):
    draw = random.Random(3)
    vocabulary = [f"w{n}" for n in range(60)]
    docs = [(i, " ".join(vocabulary[int(draw.paretovariate(0.7)) % 60] for _ in range(draw.randrange(1, 60)))) for i in range(700)]
    docs += [(700, None), (701, ""), (702, docs[5][1]), (703, docs[5][1])]
    queries = [(1, "w1 w7 W7 w33"), (2, docs[5][1]), (3, "w2"), (4, "unseen"), (5, None)]
    found = search_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(queries, "query_id long, query string"),
        k=5,
    ).collect()
    assert sorted((r.query_id, r["rank"], r.doc_id, round(r.score, 6)) for r in found) == brute_force(docs, queries, 5)


def test_many_queries_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(text_search, "QUERY_BYTES", 20_000)
    draw = random.Random(4)
    docs = [(i, " ".join(f"w{int(draw.paretovariate(0.5)) % 900}" for _ in range(draw.randrange(120)))) for i in range(600)]
    docs += [(i + 600, t) for i, t in docs[:40]]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    queries = table.where("doc_id % 4 = 0")
    repeated = queries.union(queries.where("doc_id < 50"))
    found = search_documents(table, repeated, k=7, query_id="doc_id", query="text").collect()
    assert sorted((r.query_id, r["rank"], r.doc_id, round(r.score, 6)) for r in found) == brute_force(docs, docs_every(docs, 4), 7)


def test_small_batches_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(text_search, "BATCH", 7)
    monkeypatch.setattr(text_search, "ADDED_AT_ONCE", 3)
    draw = random.Random(5)
    docs = [(i, " ".join(f"w{int(draw.paretovariate(0.5)) % 300}" for _ in range(draw.randrange(60)))) for i in range(300)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    found = search_documents(table, table.where("doc_id % 5 = 0"), k=4, query_id="doc_id", query="text").collect()
    assert sorted((r.query_id, r["rank"], r.doc_id, round(r.score, 6)) for r in found) == brute_force(docs, docs_every(docs, 5), 4)


def test_queries_with_the_same_commonest_word_are_scored_together():
    texts = [f"{('the', 'der')[i % 2]} w{i}" for i in range(10)]
    asked = pa.RecordBatch.from_pydict({"id": list(range(10)), "draw": list(range(10)), "text": texts})
    queries = text_search.Queries(pa.Table.from_batches(text_search._pack_queries([asked])))
    holders = [(w, 1 if w not in text_search._codes(["the", "der"]) else 90) for w in queries.vocabulary.tolist()]
    queries.weigh(pa.table({"word": [w for w, _ in holders], "docs": [n for _, n in holders]}), 100)
    odd = [i % 2 for i in queries.ids.tolist()]
    assert odd in (sorted(odd), sorted(odd, reverse=True))
    own = [queries.vocabulary[queries.words[a:b]].tolist() for a, b in zip(queries.begins, queries.begins[1:], strict=False)]
    assert [sorted(w) for w in own] == [sorted(text_search._codes(texts[i].split()).tolist()) for i in queries.ids]


def docs_every(docs, n):
    return [(i, t) for i, t in docs if i % n == 0]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert search_documents(docs, spark.createDataFrame([(1, "a")], "query_id long, query string")).count() == 0
