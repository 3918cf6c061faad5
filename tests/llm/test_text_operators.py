"""Line rules, piece encoding, secret scans and language profiles on small tables with odd rows.

All texts, keys and passwords here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece

from podium.llm import language_id, line_rules, pieces, secret_scan

SCHEMA = "doc_id long, text string, source string, n_chars long, spans string, score string, host string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, words: int) -> str:
    chooser = random.Random(seed)
    return " ".join(chooser.choice(WORDS) + str(chooser.randrange(50)) for _ in range(words))


def table(spark, rows):
    """Documents (doc_id, text, source) with columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, s, len(t or ""), "x", "y", "z") for i, t, s in rows], SCHEMA)


ODD = [(1, None, "a"), (2, "", "a"), (3, " \t\n ", None), (4, "Ünï côdé 日本 😀\n\nx", "b"), (None, "no id", "b"), (4, "same id", "c"), (5, "twice", "c"), (5, "twice", "c")]


def brute_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_count(spark):
    texts = [t for _, t, _ in ODD] + [prose(1, 300), "a b c a b c\na b c\n a b c\n\na b c", "é|é é\r\né|é é\r\n", prose(2, 40) + "\n" + prose(2, 40)]
    rows = line_rules.judge_documents(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_counts(texts[r.doc_id] or "")


def test_lines_shared_by_many_texts_of_a_host_go(spark):
    footer = "Read MORE stories like this one in issue 7 of our letter"
    rows = [(i, f"{prose(i, 60)}\n{footer.replace('7', str(i % 10))}", "a") for i in range(30)]
    rows += [(100 + i, prose(100, 80), "b") for i in range(30)]  # copies of one page share all lines, yet are no boilerplate
    rows += [(200, "\n".join([footer] * 20), "a"), (201, footer + "\n" + prose(7, 60), "b")]
    limits = line_rules.LineLimits(min_texts=20)
    found = {r.doc_id: r for r in line_rules.judge_documents(table(spark, rows), limits).collect()}
    assert all(found[i].kept and found[i].boilerplate_words == 12 for i in range(30))
    assert all(found[100 + i].kept and found[100 + i].boilerplate_words == 0 for i in range(30))
    assert not found[200].kept and found[201].boilerplate_words == 0
    clean = {r.doc_id: r for r in line_rules.clean_documents(table(spark, rows), limits).collect()}
    assert clean[3].text == prose(3, 60) and clean[3].n_chars == len(clean[3].text) and clean[3].host == "z"
    assert clean[201].text == rows[-1][1] and 200 not in clean


def test_long_lines_count_on_hosts_of_any_size(spark):
    long, short = "Sign up here to get all our stories by mail", "Read more"
    rows = [(i, f"{prose(i, 60)}\n{long}\n{short}" if i < 25 else prose(i, 60), "a") for i in range(6000)]
    found = {r.doc_id: r.boilerplate_words for r in line_rules.judge_documents(table(spark, rows)).collect()}
    assert all(found[i] == (10 if i < 25 else 0) for i in found)


def test_documents_left_with_few_words_are_rejected(spark):
    frame = prose(5000, 155)
    rows = [(i, f"{prose(i, 300)}\n{frame}", "a") for i in range(30)] + [(100 + n, f"{prose(n, n)}\n{frame}", "a") for n in (45, 70)]
    found = {r.doc_id: r for r in line_rules.judge_documents(table(spark, rows)).collect()}
    assert all(r.boilerplate_words == 155 and r.kept == (i != 145) for i, r in found.items())


def test_one_of_many_near_copies_stays_whole(spark):
    page = [prose(1000 + k, 20) for k in range(10)]
    copies = ["\n".join(f"{x} {WORDS[i % 18]} {WORDS[i // 18]}" if k == i % 10 else x for k, x in enumerate(page)) for i in range(60)]
    rows = [(i, text, "a") for i, text in enumerate(copies)] + [(100 + i, prose(i, 60), "a") for i in range(120)]
    clean = {r.doc_id: r.text for r in line_rules.clean_documents(table(spark, rows)).collect()}
    assert [clean.get(i) == text for i, text in enumerate(copies)].count(True) == 1
    assert all(clean[100 + i] == prose(i, 60) for i in range(120))


def test_odd_and_empty_tables_have_results(spark):
    for rows in (ODD, []):
        docs = table(spark, rows)
        assert line_rules.judge_documents(docs).count() == len(rows)
        assert line_rules.clean_documents(docs).count() == 0
        assert secret_scan.find_secrets(docs).count() == len(rows)
        assert secret_scan.redact_secrets(docs).columns == docs.columns
        assert language_id.identify_languages(docs, {}).where("lang_pred = 'und'").count() == len(rows)
        assert pieces.encode_texts(docs, model_path()).count() == len(rows)


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library():
    with open(model_path(), "rb") as file:
        model = file.read()
    own, library = pieces.PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    chooser = random.Random(3)
    letters = [chr(c) for c in range(1, 400)] + list("   \n\n\t▁▁aeiouthnssse") * 20 + ["😀", "日", "​", "﻿"]
    texts = ["".join(chooser.choices(letters, k=chooser.randrange(60))) for _ in range(3000)] + ["a" * 3000, "the" * 2000, "▁" * 99, " " * 99, "", "\n", "\n\nx"]
    for text in texts:
        ids = library.encode(text)
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids)


def test_pieces_in_a_table(spark):
    docs = table(spark, ODD)
    encoded = pieces.encode_texts(docs, model_path())
    back = encoded.select("doc_id", pieces.decode_ids(encoded["ids"], model_path()).alias("text")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in back) == sorted((i or 0, t or "") for i, t, _ in ODD)


def spans_of(text: str) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in secret_scan.find_spans(text))


def test_secret_spans():
    assert spans_of('Password: "abcdefghijkl"') == "assign:0:23"
    assert spans_of("token: password: abcdefghijklmnop") == ""  # the first match takes in the second keyword
    assert spans_of("api_key=short") == ""
    assert spans_of("AKIA" + "Q7" * 7) == "access:0:18" and spans_of("AKIA" + "Q" * 13) == ""
    assert spans_of("é " + "0a" * 8 + "g") == "hex:2:18"
    assert spans_of("secret=" + "0a" * 8) == "assign:0:23,hex:7:23"
    assert spans_of("see Zk3vQ9xT1mLp8RwY6bNc") == "opaque:4:24"


def test_copied_examples_are_told_from_live_secrets(spark):
    example, own = "password=EXAMPLEexample12", "password=Zx81kkQ0mmPl3"
    rows = [(i, f"use {example} here", f"s{i % 6}") for i in range(12)] + [(50, f"{own} and {example}", "s1"), (51, f"Zk3vQ9xT1mLp8RwY6bNc {own}", None)]
    found = {r.doc_id: r for r in secret_scan.find_secrets(table(spark, rows)).collect()}
    assert found[0].n_live == 0 and len(found[0].spans) == 1
    assert found[50].n_live == 1 and len(found[50].spans) == 2 and found[51].n_live == 2
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(table(spark, rows)).collect()}
    assert clean[0] == rows[0][1] and clean[50] == f"<secret> and {example}" and clean[51] == "<secret> <secret>"


def test_languages_on_held_out_texts(spark):
    syllables = {"aa": "lo mi ka te ru", "bb": "sch ung ber ein zu", "cc": "eau que oi ment é"}

    def text(lang: str, seed: int) -> str:
        chooser = random.Random(f"{lang}{seed}")
        return " ".join("".join(chooser.choices(syllables[lang].split(), k=3)) for _ in range(30))

    rows = [(lang, text(lang, i), i) for lang in syllables for i in range(40)]
    learned = spark.createDataFrame([*(r[:2] for r in rows if r[2] < 20), (None, "x"), ("aa", None)], "lang string, text string")
    profiles = language_id.language_profiles(learned)
    tested = spark.createDataFrame([(lang, t) for lang, t, i in rows if i >= 20] + [("und", None), ("und", "12 ,. 34"), ("und", "")], "want string, text string")
    found = language_id.identify_languages(tested, profiles).collect()
    assert set(profiles) == set(syllables) and all(r.want == r.lang_pred and 0 <= r.score <= 1 for r in found)


@pytest.mark.parametrize("size", [1, 7, 300])
def test_hashes_do_not_depend_on_the_batch(size):
    import pyarrow as pa

    from podium.llm import hashing

    texts = [prose(i, i % 9) for i in range(40)] + [None, ""]
    alone = []
    for start in range(0, len(texts), size):
        for _, _, data, bounds in hashing.chunks(pa.array(texts[start:start + size], pa.string())):
            alone.extend(hashing.find_words(data, bounds).hashes())
    words = [w for t in texts for w in (t or "").split()]
    assert len(alone) == len(words) and len(set(alone)) == len(set(words))
    assert hashlib.md5(bytes(map(int, [h & 0xFF for h in map(int, alone)]))).hexdigest() == hashlib.md5(
        bytes(int(next(a for a, w in zip(alone, words) if w == x)) & 0xFF for x in words)).hexdigest()
