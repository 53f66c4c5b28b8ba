"""Operators that judge texts, held against plain versions and held-out rows."""

import math
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lineworks.llm import cotraining, hosts, language, licenses, quality_rules, toxicity
from lineworks.llm.batches import letter_stream, text_slices, words_of
from lineworks.llm.shingles import text_shingles

# Made-up texts with awkward cases.
ODD = [None, "", " ", "a", "A", "a a a a a a", "x\ny\nx\n\n x\nx", "é ü\tß 😀 ＡＢ", "word " * 3000, "z" * 50_000, "1 2 3", "Мир труд"]


def rows_of(spark, texts, **more):
    data = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    kinds = {"lang": "string", "source": "string", "toxic": "int", "quality": "int"}
    return spark.createDataFrame(data, ", ".join(["doc_id long", "text string", *(f"{k} {kinds[k]}" for k in more)]))


def made_up_text(letters: str, words: int, chance: random.Random) -> str:
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 7))) for _ in range(words))


def test_slices_keep_every_row_once():
    batches = pa.table({"text": [t for t in ODD for _ in range(7)]}).to_batches(max_chunksize=5)
    for limit in (1, 100, 1 << 20):
        found = [t for b in text_slices(batches, limit=limit) for t in b.column("text").to_pylist()]
        assert found == [t for t in ODD for _ in range(7)]


def test_cross_parsing_matches_a_plain_greedy_parse():
    chance = random.Random(1)
    reference, text = made_up_text("abcd", 60, chance), made_up_text("abcdx", 30, chance)
    symbols = np.zeros(0x110000, np.uint8)
    for i, letter in enumerate("abcd", 1):
        symbols[ord(letter)] = i
    symbols[ord("x")] = language.OTHER
    learned, _ = letter_stream(pa.array([reference], pa.large_string()), symbols)
    table = language.suffix_automaton(learned)
    model = language.LanguageModel(["l"], symbols, np.arange(language.SYMBOLS)[None], language._moves(table, 0).ravel(), np.zeros(1, np.int32), np.ones(1))
    stream, starts = letter_stream(pa.array([text, ""], pa.large_string()), symbols)
    known, phrases = bytes(learned.tolist()), 0
    for begin in range(0, int(starts[1]), language.BLOCK):
        block = bytes(stream[begin : min(begin + language.BLOCK, starts[1])].tolist())
        at = 0
        while at < len(block):
            size = 1
            while at + size < len(block) and block[at : at + size + 1] in known:
                size += 1
            at, phrases = at + size, phrases + 1
    assert language.phrase_counts(stream, starts, model)[:, 0].tolist() == [phrases, 1]


def test_languages_of_held_out_and_odd_texts(spark):
    chance = random.Random(2)
    letters = {"aa": "abcdefgh", "bb": "efghijkl"}
    texts = [(made_up_text(letters[l], 80, chance), l) for l in letters for _ in range(30)]
    model = language.fit(rows_of(spark, [t for t, _ in texts[::2]], lang=[l for _, l in texts[::2]]))
    held = rows_of(spark, [t for t, _ in texts[1::2]] + ODD, lang=[l for _, l in texts[1::2]] + [None] * len(ODD)).withColumn("score", F.lit("own"))
    found = language.identify(held, model).orderBy("doc_id").collect()
    assert all(r.lang_pred == r.lang for r in found[: len(texts) // 2])
    for row in found[len(texts) // 2 :]:
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in row.text or ""))
        assert 0 <= row.score <= 1
    assert language.identify(held.limit(0), language.fit(held.limit(0))).count() == 0


def test_languages_of_many_scripts(spark):
    """Made-up texts of random letters: several thousand different ones in all."""
    chance = random.Random(7)
    ranges = {"en": (0x61, 0x7A), "ru": (0x430, 0x44F), "el": (0x3B1, 0x3C9), "zh": (0x4E00, 0x5600), "ko": (0xAC00, 0xB400)}
    scripts = {l: "".join(map(chr, range(a, b + 1))) for l, (a, b) in ranges.items()}
    texts = [(made_up_text(scripts[l], 80, chance), l) for l in scripts for _ in range(40)]
    model = language.fit(rows_of(spark, [t for t, _ in texts[::2]], lang=[l for _, l in texts[::2]]))
    found = language.identify(rows_of(spark, [t for t, _ in texts[1::2]], lang=[l for _, l in texts[1::2]]), model).collect()
    assert len(found) == 100 and all(r.lang_pred == r.lang for r in found)


def test_text_statistics_match_a_plain_count(spark):
    chance = random.Random(3)
    texts = ODD + [" ".join(chance.choices(["a", "b", "#c", "d\n", "é|"], k=n)) for n in (3, 49, 50, 200)]
    model = quality_rules.QualityModel(quality_rules.LinearModel(np.zeros(3 * 1024), 5.0), 1.0, 0.0)
    for row in quality_rules.judge(rows_of(spark, texts), model).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row.text or "")))
        assert (row.n_dup_lines, row.n_repeat_words, row.base_failed, row.kept) == (len(lines) - len(set(lines)), len(repeated), failed, not failed)


@pytest.mark.parametrize("kind", ["rules", "cotraining"])
def test_quality_of_held_out_texts(spark, kind):
    chance = random.Random(4)
    texts = [made_up_text("abcde" if i % 2 else "vwxyz", 60, chance) for i in range(120)]
    labels = [i % 2 for i in range(80)] + [None] * 40
    docs = rows_of(spark, texts, quality=labels, lang=["en"] * 120, source=[None, "s"] * 60)
    if kind == "rules":
        found = quality_rules.judge(docs, quality_rules.fit(docs)).select("doc_id", "kept")
        assert quality_rules.judge(docs, quality_rules.fit(docs.limit(0))).count() == 120
    else:
        model = cotraining.fit(docs.drop("quality"), docs.select("doc_id", "quality"))
        found = cotraining.classify(docs, model).select("doc_id", "accepted")
        odd = cotraining.classify(rows_of(spark, ODD, lang=[None] * len(ODD), source=[None] * len(ODD)), model)
        assert [r.accepted for r in odd.orderBy("doc_id").limit(3).collect()] == [False] * 3
        assert cotraining.fit(docs.limit(0), docs.select("doc_id", "quality")) is None
    assert all(kept == bool(i % 2) for i, kept in found.where("doc_id >= 80").collect())


def test_regressions_do_not_repeat_the_search_for_their_documents(spark, monkeypatch, capsys):
    chance = random.Random(4)
    texts = [made_up_text("abcde" if i % 2 else "vwxyz", 20, chance) for i in range(60)]
    docs = rows_of(spark, texts, quality=[i % 2 for i in range(40)] + [None] * 20, lang=["en"] * 60, source=["s"] * 60).repartition(9)
    trained, parts = cotraining._trained, []

    def explained(rows, view, label):
        rows.explain()
        parts.append(rows.rdd.getNumPartitions())
        return trained(rows, view, label)

    monkeypatch.setattr(cotraining, "_trained", explained)
    assert cotraining.fit(docs.drop("quality"), docs.select("doc_id", "quality"), rounds=1)
    plans = capsys.readouterr().out
    assert "InMemoryRelation" in plans and "Join" not in plans and "MapInArrow" not in plans
    assert max(parts) <= cotraining.TRAINING_PARTS


def test_toxicity_of_held_out_texts(spark):
    chance = random.Random(5)
    words = made_up_text("abcdefgh", 150, chance).split()
    texts = []
    for i in range(400):
        text = chance.choices(words, k=60) + ["zqzqa", "zqzqb"] * 3 * (i % 4 == 0)
        texts.append(" ".join(chance.sample(text, len(text))))
    docs = rows_of(spark, texts, toxic=[int(i % 4 == 0) for i in range(400)])
    model = toxicity.fit(docs.where("doc_id < 300"))
    found = toxicity.score(docs, model).where("doc_id >= 300").collect()
    assert sum(r.predicted == r.toxic for r in found) >= 95
    odd = toxicity.score(rows_of(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 and not math.isnan(r.score) for r in odd)
    assert toxicity.score(docs, toxicity.fit(docs.limit(0))).count() == 400


def test_letter_model_gives_probabilities():
    counts = np.random.default_rng(1).integers(0, 3, (32, 32, 32))
    assert np.allclose(toxicity.kneser_ney(counts).sum(axis=-1), 1)


def test_alignment_matches_in_order():
    chance = random.Random(6)
    for _ in range(50):
        a, b = chance.choices(range(8), k=12), chance.choices(range(8), k=9)
        found = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(i < k and j < m for (i, j), (k, m) in zip(found, found[1:], strict=False))
    assert len(licenses.align(list("axbycz"), list("abc"))) == 3


def test_license_notices(spark):
    filler = "some other words " * 300
    texts = [filler + "released under the MIT license\n" + filler, "Released under the MIT License. " * 3, "the license of MIT", *ODD]
    found = licenses.find_licenses(rows_of(spark, texts)).orderBy("doc_id").collect()
    assert [[m.license for m in r.licenses] for r in found] == [["MIT"], ["MIT"]] + [[]] * (len(ODD) + 1)
    assert (found[0].licenses[0].first_word, found[0].licenses[0].last_word) == (900, 904)


def test_license_notices_beside_copies_and_in_other_spelling(spark):
    filler = "some other words " * 300
    texts = [filler + "Released under the MIT License. " * 2 + filler, filler + "Released under the MIT Licence. " + filler, "Released under the XYZ License."]
    found = licenses.find_licenses(rows_of(spark, texts)).orderBy("doc_id").collect()
    assert [[(m.license, m.coverage) for m in r.licenses] for r in found] == [[("MIT", 1.0)], [("MIT", 0.8)], []]
    assert found[0].licenses[0].last_word - found[0].licenses[0].first_word == 4


def test_license_texts_and_standard_headers(spark):
    known = licenses.known_texts()
    filler = "some other words of the kind " * 50
    cases = [(name, text.replace("*", "")) for name, texts in known.items() for text in texts]
    # Made-up files: a license text in a comment, with a holder's name in it.
    cases.append(("BSD-3-Clause", "\n# ".join(known["BSD-3-Clause"][-1].replace("copyright holder", "Example Company").split("\n"))))
    cases.append(("MIT", "Copyright (c) 2020 Example Company\n\n * " + "\n * ".join(textwrap.wrap(known["MIT"][-1], 70))))
    found = licenses.find_licenses(rows_of(spark, [filler + text + "\n" + filler for _, text in cases])).orderBy("doc_id").collect()
    assert [r.licenses[0].license if r.licenses else None for r in found] == [name for name, _ in cases]


def test_url_parts_rules_and_reputation(spark):
    rules = [hosts.UrlRule("com/", "allow"), hosts.UrlRule("b.com/x/", "block")]
    urls = [None, "no host", "http://A.B.com/x/1?q", "http://b.com", "http://ab.com/x/#h", "x://y://z/p", "ftp://b.com/x", "http://new.org/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("own"))
    found = {r.page_id: (r.host, r.path, r.rule) for r in hosts.judge_urls(pages, rules).collect()}
    assert found == {
        0: ("", "", None), 1: ("", "", None), 2: ("a.b.com", "/x/1", "b.com/x/"), 3: ("b.com", "", None),
        4: ("ab.com", "/x/", "com/"), 5: ("y:", "//z/p", None), 6: ("b.com", "/x", "com/"), 7: ("new.org", "/1", None),
    }
    outcomes = [("bad.a.net", False)] * 30 + [("new.a.net", None), ("good.b.org", True), ("lone.info", None)] + [("good.b.org", True)] * 30
    known = {r.host: r for r in hosts.host_reputation(spark.createDataFrame(outcomes, "host string, good boolean")).collect()}
    assert known["bad.a.net"].best_case < 0.5 < known["good.b.org"].reputation
    assert known["bad.a.net"].reputation < known["new.a.net"].reputation < known["lone.info"].reputation < known["good.b.org"].reputation
    assert hosts.judge_urls(pages.limit(0), rules).count() == 0


def test_hosts_are_judged_by_their_pages_not_by_rules(spark):
    # Made-up pages: running text, a list of links, shouting, and text that only a script holds.
    prose = "<p>" + "Some quiet words about the weather. " * 12 + "</p>"
    links, shouted, hidden = '<a href="/x">' + "more offers " * 40 + "</a>", prose.upper(), f"<script>{prose}</script>"
    rules = [hosts.UrlRule("net/es/", "block"), hosts.UrlRule("com/", "allow")]
    pages = [(f"http://good.a.net/{part}/{i}", prose) for part in ("es", "en") for i in range(30)]
    pages += [(f"http://bad.b.org/{i}", (links, shouted, hidden)[i % 3]) for i in range(60)] + [("http://new.info/", None)]
    found = hosts.judge_urls(spark.createDataFrame(pages, "url string, html string"), rules).collect()
    assert {(r.host, r.path[:4] == "/es/", r.verdict) for r in found} == {
        ("good.a.net", True, "block"), ("good.a.net", False, "allow"), ("bad.b.org", False, "block"), ("new.info", False, "allow"),
    }
    kinds = spark.createDataFrame([(h,) for h in (prose, links, shouted, hidden, "", None, "天気" * 100)], "html string")
    assert [r[0] for r in kinds.select(hosts.good_page(F.col("html"))).collect()] == [True, False, False, False, False, None, True]


def test_shingles_match_plain_sets():
    texts = [t or "" for t in ODD] + ["a b c d e a b c d e a b", "A b C d", "a b c d e"]
    rows, hashes = text_shingles(pa.array(texts, pa.large_string()))
    plain = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        plain.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    assert np.bincount(rows, minlength=len(texts)).tolist() == [len(p) for p in plain]
    assert len(set(hashes.tolist())) == len(set().union(*plain))
    assert len(words_of(pa.array(["", None], pa.large_string()).fill_null(""))[0]) == 0
