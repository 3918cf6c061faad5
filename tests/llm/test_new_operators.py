"""Word runs, hard negatives and URL judgement against plain counts, on small tables with odd rows.

All texts, vectors and addresses here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from podium.llm import hard_negatives, url_filter, word_runs


def plain_runs(words):
    """Every stretch in which words a period apart are equal, tried period by period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            shorter = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if i > start and length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def loops(seed):
    chooser = random.Random(seed)
    words = [str(chooser.randrange(chooser.choice([1, 2, 3, 50]))) for _ in range(chooser.randrange(80))]
    if words and seed % 2:
        start, period = chooser.randrange(len(words)), chooser.randrange(1, 9)
        words = words[:start] + (words[start:start + period] * 80)[:len(words) - start]
    return words


def test_runs_equal_a_plain_search():
    for seed in range(3000):
        words = loops(seed)
        assert word_runs.find_runs([int(w) for w in words]) == plain_runs(words)


def test_runs_of_whole_texts(spark):
    texts = [" \t".join(loops(seed)) for seed in range(200)]
    texts += [None, "", " \n", "é " * 6 + "日本\x1c日本", "a b\n" * 30_000, "x " + "go on " * 4 + "y", "x " + "go on " * 3 + "go"]
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)] + [(None, texts[-2], 1, "")], "doc_id long, text string, n_words int, runs string")
    rows = word_runs.collapse_runs(docs.repartition(3)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (texts[r.doc_id] if r.doc_id is not None else texts[-2]) or "")
        runs = [tuple(run) for run in r.runs]
        assert runs == ([(0, 60_000, 2)] if len(words) == 60_000 else plain_runs(words)) and r.n_words == len(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert word_runs.collapse_runs(docs.limit(0)).count() == 0


def plain_negatives(rows):
    rows = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows]
    found = set()
    for a, label, anchor in rows:
        if a % 10 == 0:
            scored = sorted(((-int(v @ anchor), i, other) for i, other, v in rows if i != a))
            for p, positive, _ in [x for x in scored if x[2] == label][:5]:
                inside = [(s, i) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p]
                found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside[:10], 1)}
    return found


def test_negatives_equal_a_full_comparison(spark, monkeypatch):
    chooser = random.Random(5)
    rows = [(i, chooser.randrange(3), [round(chooser.gauss(0, 1), 1) for _ in range(4)]) for i in range(400)]
    rows += [(1000 + i, i % 3, [1.0, 0.5, 0.0, 0.0]) for i in range(300)]  # many ties
    odd = [(2000, None, [1.0] * 4), (2010, 1, None), (2020, 1, [1.0, None, 1.0, 1.0]), (2030, 1, [float("nan")] * 4), (None, 1, [1.0] * 4), (2040, 1, [math.inf] * 4)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, label int, embedding array<double>, rank string")
    for size in (8192, 250):  # one block, and several
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", size)
        found = hard_negatives.mine_negatives(table, table["vec_id"] % 10 == 0).collect()
        assert {tuple(r) for r in found} == plain_negatives(rows) and len(found) == len(set(found))
    assert hard_negatives.mine_negatives(table.limit(0), table["vec_id"] % 10 == 0).count() == 0


def test_reading_stops_before_the_end():
    import pyarrow as pa
    vectors = np.random.Generator(np.random.PCG64(1)).normal(size=(5000, 2))
    block = hard_negatives.SortedLists(pa.table({"vec_id": range(5000), "label": [0] * 5000, "vector": list(vectors)}), 256, 2)
    anchor, read = np.array([300, -200]), 0
    best = np.sort(block.vectors @ anchor)[::-1]
    for rows, _, bound in block.read(anchor):
        read += len(rows)
        if bound < best[9]:
            break
    assert read < 2500
    (_, scores), = hard_negatives.search(block, anchor, 10, np.ones(5000, bool), [(-np.inf, np.inf)])
    assert list(scores) == list(best[:10])


RULES = [url_filter.Rule("org", "/", True), url_filter.Rule("shop.org", "/buy/", False), url_filter.Rule("eu.shop.org", "/buy/", True)]


def test_rules_and_parts_of_urls(spark):
    urls = {"http://A.Org/x?y#z": ("a.org", "/x", "org/", "allow"), "https://my.shop.org/buy/1": ("my.shop.org", "/buy/1", "shop.org/buy/", "block"),
            "s://eu.shop.org/buy/#": ("eu.shop.org", "/buy/", "eu.shop.org/buy/", "allow"), "http://notshop.org/buy/": ("notshop.org", "/buy/", "org/", "allow"),
            "http://x.org?/buy/": ("x.org", "", None, None), "a.org/x": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for r in url_filter.judge_urls(pages, RULES).collect():
        host, path, rule, verdict = list(urls.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_models_tell_unseen_urls_apart(spark):
    chooser = random.Random(3)
    word = lambda letters: "".join(chooser.choice(letters) for _ in range(8))
    good, bad = (lambda: word("aeioulmnr")), (lambda: word("xzqkjw0987"))
    rows = [f"http://{good()}.org/{good()}" for _ in range(300)] + [f"http://a.shop.org/buy/{bad()}" for _ in range(300)]
    rows += [f"http://{good()}.net/{good()}" for _ in range(50)] + [f"http://{bad()}.net/buy/{bad()}" for _ in range(50)] + ["http://same.net/x" * 200] * 3
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"), RULES).collect()
    verdicts = {r.page_id: r.verdict for r in found}
    assert len(found) == len(rows)
    assert sum(verdicts[i] == "allow" for i in range(600, 650)) >= 48 and sum(verdicts[i] == "block" for i in range(650, 700)) >= 48


def test_scores_equal_a_plain_model(spark):
    texts = [("a.org/abc", True), ("a.org/abd", True), ("b.net/zz%", False), ("b.net/ü", False), ("", None), ("a.net/abz", None), ("a.net/abz", None)]
    urls = spark.createDataFrame(texts, "text string, allow boolean")
    symbols = lambda text: [0, 0] + [url_filter.ALPHABET.find(c) + 1 for c in text] + [0]
    threes = lambda text: list(zip(symbols(text), symbols(text)[1:], symbols(text)[2:]))

    def chance(allow):
        count = Counter(x for text, kind in texts if kind is allow for x in threes(text))
        def of(context, shorter):
            fitting = {x: n for x, n in count.items() if x[:2][-len(context):] == context}
            return lambda c: ((sum(n for x, n in fitting.items() if x[2] == c) + len({x[2] for x in fitting}) * shorter(c)) /
                              (sum(fitting.values()) + len({x[2] for x in fitting})) if fitting else shorter(c))
        single = lambda c: (sum(n for x, n in count.items() if x[2] == c) + 1) / (sum(count.values()) + url_filter.SYMBOLS)
        return lambda a, b, c: of((a, b), of((b,), single))(c)

    allowed, blocked = chance(True), chance(False)
    found = url_filter.with_scores(urls, url_filter.url_model(urls)).collect()
    assert len(found) == len(texts)
    for r in found:
        gains = [math.log(allowed(*x) / blocked(*x)) for x in threes(r.text)]
        assert abs(r.score - sum(gains) / len(gains)) < 1e-5
