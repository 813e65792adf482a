"""Corpus operators on small rows with known answers. All texts, keys and addresses are made up for the tests."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillwright.llm import (
    components,
    decontamination,
    fingerprints,
    language,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    texts,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, component long"


def documents(spark, rows):
    """Rows of (doc_id, text, lang); the further columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "k", 1) for i, t, lang in rows], SCHEMA)


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


ODD = [(None, "a b c d e f g", None), (90, None, "en"), (91, "", None), (92, " \n\t ", "en"), (93, "12 34 !", None), (94, "é", "fr")]


def shingle_set(text, size):
    w = text.encode().lower().split()
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def test_word_hashes_split_and_fold_ascii_only():
    hashes, offsets = texts.word_hashes(["The cat\x0bsat", "", "the É é\xa0x"])
    assert list(offsets) == [0, 3, 3, 6]
    assert hashes[0] == hashes[3] and len(set(hashes.tolist())) == 5


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7)]
    got = {r.id: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {100 + i: 100 for i in range(9)}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 3000])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    """Also where a group of copies, many of them too far apart to be linked, fills several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rows = []
    rng = random.Random(5)
    for c in range(120):
        copy = words(77, 150)
        for _ in range(rng.randrange(14)):
            copy[rng.randrange(150)] = f"edit{rng.randrange(10**6)}"
        rows.append((1000 + c, " ".join(copy), "en"))
    for g in range(6):
        base = words(g, 20 + 30 * g)
        for c in range(5):
            copy = list(base)
            for _ in range(c):
                copy[random.Random(g * 10 + c).randrange(len(copy))] = f"edit{g}{c}"
            rows.append((g * 10 + c, " ".join(copy), "en"))
    rows += [(200, "a b c d e f g h", "en"), (201, "a b c d e f g h", "en"), (202, "A B\nc d e f g h i", "en"), *ODD, (94, "é", "fr")]
    got = near_duplicates.near_duplicates(documents(spark, rows), shingle=3, similarity=0.85).collect()
    sets = {i: shingle_set(t or "", 3) for i, t, _ in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sorted(sets), 2):
            if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(sets[i]), group[i]) for i in sets}
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)


def test_pipeline_keeps_each_text_once(spark):
    """Also where rows are delivered twice, lack a doc_id or share one with a copy of another text."""
    first, second, third = (" ".join(words(800 + i, 100)) for i in range(3))
    rows = [(1, first, "en"), (None, second, "en"), (2, third, "en"), (2, first + " end", "en"), (3, "", "en"), (None, None, "en")]
    got = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows * 2), "")
    assert got.columns == documents(spark, rows).columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter((i, t) for i, t, _ in rows if t != first + " end")


def test_languages_and_mixtures(spark):
    english, german = "the cat sat with this other thing and that", "der hund ging nicht durch die alte stadt und ich"
    train = documents(spark, [(i, english, "en") for i in range(9)] + [(i, german, "de") for i in range(9)] + ODD)
    identify = language.language_of(language.train(train), spark)
    rows = documents(spark, [(1, "That other cat", None), (2, "die alte Stadt", None), (3, (english + " ") * 20 + (german + " ") * 20, None), *ODD])
    got = {r.doc_id: r.f for r in rows.select("doc_id", identify("text").alias("f")).collect()}
    assert (got[1].lang, got[2].lang) == ("en", "de")
    assert sorted(got[3].langs) == ["de", "en"] and 0.4 < min(got[3].shares) < 0.6
    assert all(got[i].lang == "und" and got[i].score == 0 for i in (90, 91, 92, 93))
    nothing = language.language_of(language.train(train.limit(0)), spark)
    assert {r[0] for r in rows.select(nothing("text")["lang"]).collect()} == {"und"}


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    normal = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.random(shape))
    model = language_model.States(normal(3), normal(3, 3), normal(3, 4).T.copy())
    samples = [np.array([1, 2, 1]), np.array([], int), np.array([3])]
    for text, got in zip(samples, language_model.log_likelihood(model, samples), strict=True):
        symbols, total = [*text, 0], 0.0
        for path in itertools.product(range(3), repeat=len(symbols)):
            p = model.start[path[0]] * model.emits[symbols[0], path[0]]
            for a, b, s in zip(path, path[1:], symbols[1:], strict=False):
                p *= model.moves[a, b] * model.emits[s, b]
            total += p
        assert got == pytest.approx(np.log(total))
    counts = language_model.expected_counts(model, samples)
    start, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for text in samples:
        symbols, paths = [*text, 0], {}
        for path in itertools.product(range(3), repeat=len(symbols)):
            paths[path] = model.start[path[0]] * np.prod([model.emits[s, i] for s, i in zip(symbols, path)]) * np.prod(
                [model.moves[a, b] for a, b in zip(path, path[1:])])
        for path, p in paths.items():
            p /= sum(paths.values())
            start[path[0]] += p
            np.add.at(moves, (list(path[:-1]), list(path[1:])), p)
            np.add.at(emits, (symbols, list(path)), p)
    for got, want in ((counts.start, start), (counts.moves, moves), (counts.emits, emits)):
        assert got == pytest.approx(want, abs=1e-5)
    assert counts.fit == pytest.approx(language_model.log_likelihood(model, samples).sum(), rel=1e-5)


def test_unigram_score_and_odd_rows(spark):
    docs = documents(spark, [(1, "a b A", "en"), (2, "a zz", "en"), (2, "a zz", "en"), *ODD])
    got = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") == 1).collect()}
    total, kinds = 4, 3
    p = lambda c: np.log10((c + 0.5) / (total + 0.5 * (kinds + 1)))
    assert (got[2].n_tokens, got[2].n_known, got[2].train_tokens) == (3, 2, 4)
    assert got[2].base_score == pytest.approx(p(2) + p(0) + p(1))
    assert got[90].n_tokens == 1 and got[90].base_score == pytest.approx(p(1))
    assert all(r.score < 0 for r in got.values())


@pytest.mark.parametrize("frequent", [500_000, 2_000])
def test_every_training_round_counts_all_documents(spark, monkeypatch, frequent):
    """Also where rarer words share symbols, each word then with its part of the symbol's probability."""
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rows = [(i, " ".join(words(i, 3)), None) for i in range(9000)]
    got = {r.doc_id: r.score for r in language_model.score(documents(spark, rows), F.lit(True)).collect()}
    counts = Counter(w for _, t, _ in rows for w in t.encode().split())
    common = sorted(w for w, c in counts.items() if c * frequent >= 4 * len(rows))
    assert (len(common) == len(counts)) == (frequent == 500_000)
    symbols = language_model.Symbols(common)
    classes, kinds = Counter(), Counter()
    for w, c in counts.items():
        classes[symbols[w]] += c
        kinds[symbols[w]] += 1
    known = np.array([len(rows), *(classes[i] for i in range(1, symbols.size))]) + 0.5
    samples = [symbols.of(t.encode().split()) for _, t, _ in rows]
    model, before = language_model.first_model(known / known.sum()), -np.inf
    for _ in range(language_model.ROUNDS):
        found = language_model.expected_counts(model, samples)
        model = language_model.next_model(found, known / known.sum())
        if language_model.converged(before, found.fit):
            break
        before = found.fit
    part = {w: np.log10((c + 0.5) / (classes[symbols[w]] + 0.5 * (kinds[symbols[w]] + 1))) for w, c in counts.items() if w not in common}
    expected = language_model.log_likelihood(model, samples) / np.log(10)
    expected += [sum(part.get(w, 0) for w in t.encode().split()) for _, t, _ in rows]
    assert [got[i] for i in range(len(rows))] == pytest.approx(expected.tolist(), rel=1e-4)


def with_next(docs, labels):
    return fingerprints.map_with_next(docs, labels, lambda rows: rows, "doc_id long, text string, next_text string, label long")


def test_fingerprints_and_neighbours(spark):
    long = " ".join(words(1, 300))
    docs = documents(spark, [(i, f"text {i}", None) for i in range(50)] + [(60, long, None), (61, long, None), (62, long + " end", None), *ODD[1:]])
    labels = spark.createDataFrame([(7, -7), (60, 5), (None, 9), (1234, 1)], "doc_id long, label long")
    paired = {r.doc_id: r for r in with_next(docs, labels).collect()}
    assert {i: r.label for i, r in paired.items()} == {i: i for i in paired} | {7: -7, 60: 5}
    ids = sorted(paired, reverse=True)
    assert all(paired[a].next_text == paired[b].text for a, b in zip(ids, ids[1:] + ids[:1], strict=True))
    prints = fingerprints.text_fingerprints([long, long, long + " end", "", "x"])
    assert fingerprints.likeness(prints[:1], prints[1:2]) == 1 and fingerprints.likeness(prints[:1], prints[2:3]) > 0.9
    groups = {r.doc_id: r.component_id for r in fingerprints.similar_documents(docs).collect()}
    assert groups[60] == groups[61] == groups[62] == 60 and groups[3] == 3 and 91 not in groups


def test_similar_documents_of_one_template_equal_brute_force(spark):
    """Variants of a template are too far apart to be linked, each has near copies, and short texts differ in front."""
    rng = random.Random(3)
    template, rows = words(50, 150), []
    for v in range(80):
        variant = list(template)
        for _ in range(9):
            variant[rng.randrange(150)] = f"variant{v}"
        for c in range(5):
            copy = list(variant)
            copy[rng.randrange(150)] = f"copy{c}"
            rows.append((rng.randrange(10**9), " ".join(copy), None))
    for i in range(20):
        short = " ".join(words(700 + i, 10))
        rows += [(10**9 + 2 * i, short, None), (10**9 + 2 * i + 1, "first " + short, None)]
    docs = documents(spark, rows + ODD[1:])
    similar = fingerprints.similar_documents(docs).withColumnRenamed("component_id", "label")
    got = {r.doc_id: r.label for r in with_next(docs, similar).collect()}
    sets = {i: shingle_set(t, 5) for i, t, _ in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    assert len(set(group.values())) > 20
    assert got == group | {i: i for i, _, _ in ODD[1:]}


def test_url_rules_then_model(spark):
    pages = spark.createDataFrame([(1, "http://A.example.org/es/1?x"), (2, "https://x.com/de"), (3, "http://casino-bonus.net/win"), (4, None), (5, "no url"), (6, "http://blog.garden.net/en/5"),
                                   (7, "http://plain.org?q"), (8, "http://plain.org/")],
                                  "page_id long, url string")
    model = url_filter.train(url_filter.labelled_urls(spark))
    got = {r.page_id: r for r in url_filter.judge(pages, [("org/", "allow"), ("example.org/es/", "block"), ("com/de", "block")], model).collect()}
    assert (got[1].host, got[1].path, got[1]["rule"], got[1].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert (got[2].verdict, got[3].verdict, got[6].verdict) == ("block", "block", "allow")
    assert (got[4].host, got[4].path, got[5].host, got[4]["rule"]) == ("", "", "", None)
    assert (got[7].path, got[7]["rule"], got[8]["rule"]) == ("", None, "org/")


def test_url_model_on_addresses_it_has_not_seen(spark):
    # Made-up addresses, none of them among those the model learns from.
    blocked = """mega-casino.example/bonus casino-games.example/en poker-bets.example/play cheap-viagra.example/order slots-jackpot.example
        free-porn-videos.example/new buy-replica-watches.example/sale payday-loans-online.example/apply xxx-cams.example/live
        sports-betting-odds.example/today""".split()
    allowed = """botany.example/plants/moss www.city-council.example/minutes/2021 orchestra.example/concerts blog.woodwork.example/chairs
        swimming.example/lessons geology.example/en/rocks maps.example/france/lyon library.example/opening-hours
        physics.example/papers/77 kindergarten.example/contact""".split()
    rows = [(i, f"https://{u}") for i, u in enumerate(blocked + allowed)]
    model = url_filter.train(url_filter.labelled_urls(spark))
    got = {r.page_id: r.verdict for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"), [], model).collect()}
    right = sum(got[i] == ("block" if i < len(blocked) else "allow") for i in got)
    assert len(got) == 20 and right >= 18


def plain_rule(url, rules):
    """Host, path and longest fitting rule, by string search."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:max(cut, end)]
    fits = [r for r, _ in rules if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_url_rules_equal_a_plain_search(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow")]
    hosts = ["Example.ORG", "a.example.org", "notexample.org", "org", "x.com", "com.x", "", "É.org"]
    ends = ["", "/", "/es/", "/es", "/en/12", "/fr/?q=/es/", "?/es/", "#/en/1", "/a#b?c", "/a://b", "/" + "x" * 100000]
    urls = [f"{s}{h}{e}" for s in ("http://", "://", "") for h in hosts for e in ends] + [None, "", "http:/x.org/", "a\n://x.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    model = url_filter.train(url_filter.labelled_urls(spark))
    got = {r.page_id: (r.host, r.path, r["rule"]) for r in url_filter.judge(pages, rules, model).collect()}
    assert got == {i: plain_rule(u, rules) for i, u in enumerate(urls)}


def test_licences(spark):
    mit = "x\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the rest). The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    docs = documents(spark, [(1, "Intro\nReleased under the MIT  License.\nEnd", None), (2, mit, None), (3, "a license", None), *ODD])
    got = [(r.doc_id, r.license, len(r.sentences), r.first_word) for r in licenses.find_licenses(docs).orderBy("doc_id").collect()]
    assert [g[:3] for g in got] == [(1, "MIT", 1), (2, "MIT", 2)]


def test_licence_notices_of_a_family_are_told_apart():
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; {}"
    later = "either version {} of the License, or (at your option) any later version."
    notices = {
        gnu.format("General Public License", "version 2 of the License."): "GPL-2.0-only",
        gnu.format("General Public License", later.format(2)): "GPL-2.0-or-later",
        gnu.format("General Public License", later.format(3)): "GPL-3.0-or-later",
        gnu.format("Lesser General Public License", later.format("2.1")): "LGPL-2.1-or-later",
        gnu.format("Lesser General Public License", later.format(3)): "LGPL-3.0-or-later",
        gnu.format("Affero General Public License", later.format(3)): "AGPL-3.0-or-later",
        "Licensed under the ISC License.": "ISC", "Licensed under CC0 1.0.": "CC0-1.0", "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
    }
    for notice, name in notices.items():
        names = [n for n, _ in licenses.known_sentences("Some words. " + notice.replace(" ", "\n", 3) + " More.")]
        assert [(n, size) for n, _, size in licenses.match_rules(names)] == [(name, len(names))]
    every = [s for _, rule in licenses.RULES for s in rule]
    assert set(every) == set(licenses.SENTENCES)


def test_budgets_go_to_siblings_before_ancestors(spark):
    supply = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", None, 1000)], "top string, low string, capacity long")
    got = {(r.top, r.low): r.budget for r in mixing.leaf_budgets(supply, ["top", "low"], {("a", "x"): 3.0}, 200).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 90, ("b", None): 100}


def test_mixture_meets_its_budget(spark):
    docs = documents(spark, [(i, "w " * 10, "en" if i % 4 else None) for i in range(2000)] + ODD)
    chosen = mixing.mix(docs, {"lang": F.col("lang")}, {("en",): 1.0}, share=0.5)
    assert chosen.columns == [*docs.columns, "epochs"]
    tokens = {r.lang: r.n for r in chosen.groupBy("lang").agg(F.sum(F.col("epochs") * 10).alias("n")).collect()}
    assert all(abs(tokens[k] - 5000) < 60 for k in ("en", None))
    assert chosen.orderBy("doc_id").collect() == mixing.mix(docs.repartition(7), {"lang": F.col("lang")}, {}, share=0.5).orderBy("doc_id").collect()
    assert mixing.mix(docs.limit(0), {"lang": F.col("lang")}, {}).count() == 0


def test_secret_places_and_masks(spark):
    key = "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"
    docs = documents(spark, [(1, 'é😀 token = "abcdefgh12" AKIAABCDEFGHIJKL12', None), (2, f"see {key} and internationalisation_of_names", None), (3, "token=short", None), *ODD])
    ordinary = spark.createDataFrame([(w, False) for w in ("configuration_manager", "international_agreement", "parliament_sessions", "some-ordinary-words") * 20], "sample string, random boolean")
    ratios = secret_scan.train(secret_scan.random_samples(spark.range(500)).unionByName(ordinary))
    found = secret_scan.with_secrets(docs, ratios)
    got = {r.doc_id: r for r in found.select("doc_id", secret_scan.as_text(F.col("spans")).alias("s"), secret_scan.masked(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert got[1].s == "assign:3:22,access:24:42" and got[1].t == 'é😀 [SECRET]" [SECRET]'
    assert got[2].s == "random:4:44" and got[2].t == "see [SECRET] and internationalisation_of_names"
    assert got[3].s == got[90].s == "" and got[90].t is None


def test_quality_learns_from_passages(spark):
    rows = [(i, " ".join(words(i, 150)) if i % 2 else "### BUY!! NOW!! " * 40, None) for i in range(200)]
    docs = documents(spark, rows + ODD)
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(None, 1), (999, 0), (5, None)], "doc_id long, quality int")
    score = quality.quality_of(quality.train(docs, labels), spark)
    got = {r.doc_id: r.s for r in docs.select("doc_id", score("text").alias("s")).collect()}
    assert min(got[i] for i in range(151, 200, 2)) > 0.7 > 0.3 > max(got[i] for i in range(150, 200, 2))
    assert 0 <= got[90] <= 1 and got[90] == got[91]
    untrained = quality.quality_of(quality.train(docs, labels.limit(0)), spark)
    assert docs.select(untrained("text")).distinct().count() == 1


def test_benchmark_passages_also_paraphrased(spark):
    items = [" ".join(words(1000 + i, 40)) for i in range(20)]
    changed = items[3].split()
    changed[5:30:5] = ["other"] * 5
    docs = documents(spark, [(i, " ".join(words(i, 200)), None) for i in range(30)] + [(40, "start " * 30 + items[7] + " end" * 50, None), (41, " ".join(changed), None), *ODD])
    benchmark = spark.createDataFrame([*enumerate(items), (20, None), (21, "")], "item_id long, text string")
    got = decontamination.find_benchmark_passages(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(40, 7), (41, 3)}
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_benchmark_passages_that_many_documents_hold(spark):
    """Every third document leaks the same passage, and others leak short ones once, all between unrelated words."""
    items = [" ".join(words(2000 + i, 16 + i)) for i in range(40)]
    own = [words(5000 + i, 120) for i in range(300)]
    held = {i: 1 if i % 3 == 0 else i % 40 for i in range(300) if i % 3 == 0 or i % 7 == 0}
    docs = [(i, " ".join(w[:50 + i % 12] + ([items[held[i]]] if i in held else []) + w[50 + i % 12:]), None) for i, w in enumerate(own)]
    got = decontamination.find_benchmark_passages(documents(spark, docs), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == set(held.items())
