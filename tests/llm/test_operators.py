"""Each operator against a plain version. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from postlens.llm import (
    embedding_groups, language_id, language_model, licenses, mixing, outliers, piece_tokenizer, preferences, repeated_passages, simhash,
)
from postlens.llm.license_rules import BASE_PHRASES, signatures, spellings
from postlens.llm.queries import piece_model
from tests.llm import brute

DOCS = "doc_id long, text string, lang string, source string, score string, labels string"


@pytest.fixture(scope="module")
def texts():
    """Odd texts: null, empty, blank, repeated, long, and copies with small changes."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7)))
    line = lambda n: " ".join(word() for _ in range(n))
    passages = [line(40) for _ in range(4)]
    odd = [None, "", " \t\n ", "!!!", "One", "one TWO", "x" * 5000, "ab " * 400, "a\n\na\nb\n a\n", "☃▁ \x00 <s> 😀",
           "Under the MIT License; CC-BY-NC 4.0. Apache License, Version 2.0", "mit license, GNU GPL v3"]
    made = ["\n".join([line(rng.randrange(60)), rng.choice(passages), line(rng.randrange(9))]) for _ in range(30)]
    return dict(enumerate([*odd, *made, *made[:5], *(m.replace("a", "b", 1) for m in made[:5]), line(20_000)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with nulls in other columns, and with columns named like results."""
    rows = [(i, t, rng, None if i % 7 == 0 else f"s{i % 3}", "taken", None) for i, t in texts.items() for rng in [None if i % 5 else "en"]]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_simhash_groups(docs, texts):
    found = simhash.near_duplicates(docs.union(docs)).collect()
    prints = {i: brute.simhash(t) for i, t in texts.items()}
    groups = brute.groups(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(found) == 2 * len(texts)
    assert {tuple(r) for r in found} == {(i, f"{prints[i]:016x}", groups[i]) for i in texts}


def test_fingerprints_in_more_groups_of_bits(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in prints]
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    classes = spark.createDataFrame(rows, "fingerprint long, id long").dropDuplicates(["fingerprint"])
    four, six = ({frozenset(r) for r in simhash.similar_fingerprints(classes, 3, groups).distinct().collect()} for groups in (4, 6))
    assert four == six and len(four) >= 39


@pytest.mark.parametrize("crowded", [0, 2_000])
def test_repeated_passages(docs, texts, crowded, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    want = brute.without_repeats(texts)
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.repeat_digests(docs.union(docs)).collect()} == want
    left = repeated_passages.remove_repeats(docs)
    assert left.columns == docs.columns
    assert all(r.text == texts[r.doc_id] for r in left.collect() if want[r.doc_id][1] == 0)


def test_arrays_merge_geometrically():
    family = repeated_passages.SuffixArrays()
    for k in range(40):
        hashes = np.arange(10 * k, 10 * k + 10, dtype=np.uint64)
        assert not family.add(hashes, np.full(10, k), np.arange(10)).any()
        assert len(family.arrays) <= 6
    assert family.add(np.arange(400, dtype=np.uint64), np.full(400, 99), np.arange(400)).all()


def test_statistics_and_outliers(docs, texts):
    rows = {r.doc_id: r for r in outliers.judge(docs).collect()}
    for i, text in texts.items():
        r, want = rows[i], brute.statistics(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_outliers_leave_the_usual(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    usual = [" ".join(rng.choices(words, k=rng.randrange(80, 300))) for _ in range(600)]
    odd = [" ".join(w + "$%&|" for w in rng.choices(words, k=120)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(usual + odd)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in outliers.judge(docs).where("kept").collect()}
    assert kept == set(range(600))


def test_each_statistic_alone_rejects(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 8))) for _ in range(5000)]
    some = lambda n: rng.choices(words, k=n)
    lines = lambda ws: "\n".join(" ".join(ws[i : i + 12]) for i in range(0, len(ws), 12))
    usual = [lines(some(rng.randrange(80, 300))) for _ in range(600)]
    passage = some(45)
    odd = {
        "length": lines(some(20_000)), "word_length": lines([w + w[::-1] + w for w in some(150)]), "symbols": lines([w[:-1] + "$" for w in some(150)]),
        "lines": " ".join(some(150)) + "\n" + "\n".join(rng.choices(words[:12], k=80)), "repeats": " ".join([*passage, *some(55), *passage, *some(55)]),
    }
    rows = [(i, t, "en", "a") for i, t in enumerate([*usual, *odd.values()])]
    found = outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("not base_failed and not kept")
    assert {r.doc_id for r in found.collect()} == set(range(600, 605))


def test_small_groups_are_judged_by_their_language(spark):
    """Sources with few documents reject outliers of their own language, not what is usual in it but odd elsewhere."""
    rng = random.Random(4)
    words = {"a": ["".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(3000)], "b": ["".join(rng.choice("stuvw") for _ in range(14)) for _ in range(3000)]}
    text = lambda lang: " ".join(rng.choices(words[lang], k=rng.randrange(80, 300)))
    rows = [(i, text(lang), lang, f"s{i % 9}") for i, lang in enumerate(["a"] * 900 + ["b"] * 300)]
    rows += [(2_000, text("a"), "b", "s1"), (2_001, text("b"), "a", "s1"), (2_002, text("b"), "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in outliers.judge(docs).where("not kept").collect()} == {2_000, 2_001}


def test_license_phrases(docs, texts):
    found = {r.doc_id: r for r in licenses.scan(docs).collect()}
    for i, text in texts.items():
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute.phrases(text, BASE_PHRASES)
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert 0 <= r.score <= 1


def test_contained_detections_are_suppressed(spark):
    text = "licensed under the GNU Lesser General Public License, version 3, or CC BY-SA 4.0"
    found = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.labels == "cc-by-sa,lgpl-3"


def test_every_license_rule_is_tried(spark):
    """Texts with nothing but one rule's wording, in its shortest and its longest spelling."""
    rules = [(rule["label"], pick(spellings(rule["pattern"]), key=len)) for rule in signatures() for pick in (min, max)]
    rules += [("bsd-3-clause", "Distributed under BSD-3-Clause"), ("0bsd", "0BSD"), ("bsd-2-clause", "FreeBSD 2-Clause"), ("openrail", "CreativeML OpenRAIL-M")]
    found = licenses.scan(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rules)], "doc_id long, text string")).collect()
    assert [(*rules[r.doc_id], r.labels) for r in found if rules[r.doc_id][0] not in r.labels.split(",")] == []


def test_licenses_in_their_usual_wording(spark):
    """Identifiers, names and notices as real projects write them."""
    identifiers = {
        "0bsd": "0BSD", "afl-3": "AFL-3.0", "agpl-3": "AGPL-3.0-only AGPL-3.0-or-later AGPLv3", "apache-1": "Apache-1.1", "apache-2": "Apache-2.0",
        "artistic-2": "Artistic-2.0", "bsd-2-clause": "BSD-2-Clause", "bsd-3-clause": "BSD-3-Clause BSD-3-Clause-Clear", "bsd-4-clause": "BSD-4-Clause",
        "bsl-1": "BSL-1.0", "business-source": "BUSL-1.1", "cc-by": "CC-BY-4.0", "cc-by-nc,cc-by-nc-sa": "CC-BY-NC-SA-4.0", "cc-by-sa": "CC-BY-SA-3.0", "cc0-1": "CC0-1.0",
        "cddl-1": "CDDL-1.0", "cecill-2": "CECILL-2.1", "ecl-2": "ECL-2.0", "elastic-2": "Elastic-2.0", "epl-1": "EPL-1.0", "epl-2": "EPL-2.0", "eupl-1": "EUPL-1.2",
        "gfdl-1": "GFDL-1.3-or-later", "gpl-2": "GPL-2.0-only GPL-2.0+ GPLv2", "gpl-3": "GPL-3.0-only GPL-3.0-or-later GPLv3+", "isc": "ISC",
        "lgpl-2": "LGPL-2.1-only LGPL-2.1-or-later", "lgpl-3": "LGPL-3.0-only", "lppl-1": "LPPL-1.3c", "mit": "MIT", "mit-0": "MIT-0", "mpl-1": "MPL-1.1",
        "mpl-2": "MPL-2.0", "ms-pl": "MS-PL", "ncsa": "NCSA", "odbl-1": "ODbL-1.0", "ofl-1": "OFL-1.1", "osl-3": "OSL-3.0", "php-3": "PHP-3.01",
        "postgresql": "PostgreSQL", "psf-2": "PSF-2.0 Python-2.0", "sspl-1": "SSPL-1.0", "unlicense": "Unlicense", "upl-1": "UPL-1.0", "wtfpl": "WTFPL", "zlib": "Zlib",
        "zpl-2": "ZPL-2.1",
    }
    texts = [(label, f"// SPDX-License-Identifier: {name}") for label, names in identifiers.items() for name in names.split()]
    texts += [
        ("apache-2,mit", 'license = "MIT OR Apache-2.0"'), ("apache-2,mit", "SPDX-License-Identifier: Apache-2.0 OR MIT"), ("mit", '"license": "MIT",'),
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice"),
        ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
        ("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
        ("lgpl-2", "GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n * version 2.1 of the License, or"),
        ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public\n License, v. 2.0."), ("epl-2", "the Eclipse Public License v2.0"),
        ("unlicense", "This is free and unencumbered software released into the public domain."), ("bsd", "a BSD-style license"),
        ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"),
        ("", "The museum of Ruby and Intel asked for a driving licence."), ("", "the EPL 2-0 win, and in the AFL 3.0 goals a game"),
    ]
    found = licenses.scan(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")).collect()
    assert [(*texts[r.doc_id], r.labels) for r in found if texts[r.doc_id][0] != r.labels] == []


def test_tokens_match_the_library(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    digests = {r.doc_id: tuple(r[1:]) for r in piece_tokenizer.token_digests(docs, piece_model()).collect()}
    for r in piece_tokenizer.encode(docs, piece_model()).collect():
        ids = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert (r.ids, r.decoded) == (ids, library.decode(ids))
        assert digests[r.doc_id] == (len(ids), sha(" ".join(map(str, ids))), sha(r.decoded))


def test_mix_takes_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(60), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (mixing.mix(d).join(docs.select("doc_id", "source"), "doc_id").collect() for d in (docs, docs.repartition(7)))
    assert sorted(map(str, first)) == sorted(map(str, again))
    sizes, taken, target = {}, {}, {}
    for r in first:
        assert r.size == len(rows[r.doc_id][1].split()) and r.taken <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    order = ["a", "b", "c", "d", None]
    weights, full = dict(zip(order, [5, 2, 1, 5, 2])), set()
    while True:  # share again what sources at their limit leave
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        want = {s: 2 * sizes[s] if s in full else rest * weights[s] / sum(weights[t] for t in order if t not in full) for s in order}
        if not (over := {s for s in order if want[s] > 2 * sizes[s] + 1e-6}):
            break
        full |= over
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 120 for s in order)


def test_language_is_told(spark, docs):
    rng = random.Random(4)
    parts = {"x": ["ka", "to", "mi", "re"], "y": ["sch", "ung", "ein", "ter"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
    labelled = spark.createDataFrame([(text(lang), lang) for lang in "xy" * 40] + [(None, "x"), ("a", None)], "text string, lang string")
    unseen = spark.createDataFrame([(i, text("xy"[i % 2])) for i in range(60)] + [(90, None), (91, "12 !")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(unseen, labelled).collect()}
    assert found == {**{i: "xy"[i % 2] for i in range(60)}, 90: "und", 91: "und"}
    assert language_id.keep_identified(unseen, labelled).count() == 60
    assert {r.lang_pred for r in language_id.identify(docs, labelled.limit(0)).collect()} == {"und"}


@pytest.mark.parametrize("cells", [0, language_id.TABLE_CELLS])
def test_languages_of_many_scripts_are_told(spark, cells, monkeypatch):
    """Made-up languages, two to a script, with hundreds of letters in all."""
    monkeypatch.setattr(language_id, "TABLE_CELLS", cells)
    rng = random.Random(6)
    scripts = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшщыьэюя", "αβγδεζηθικλμνξοπρστυφχψω", "".join(map(chr, range(0x4E00, 0x4F2C)))]
    words = {f"{k}{half}": ["".join(rng.choices(s, k=3)) for _ in range(60)] for k, s in enumerate(scripts) for half in "ab"}
    text = lambda lang: " ".join(rng.choices(words[lang], k=30))
    labelled = spark.createDataFrame([(text(lang), lang) for lang in words for _ in range(40)], "text string, lang string")
    unseen = {i: lang for i, lang in enumerate([*words] * 10)}
    frame = spark.createDataFrame([(i, text(lang)) for i, lang in unseen.items()], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify(frame, labelled).collect()} == unseen


def test_automaton_accepts_exactly_the_substrings():
    codes = [2, 3, 2, 2, 3, 4, 2, 3, 3]
    steps = language_id.suffix_automaton(codes)
    substrings = {tuple(codes[i:j]) for i in range(9) for j in range(i, 10)}
    for n in range(5):
        for word in np.ndindex(*[3] * n):
            state, word = 1, tuple(c + 2 for c in word)
            for code in word:
                state = steps[state].get(code, 0) if state else 0
            assert bool(state) == (word in substrings)


def test_embedding_links(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 24))
    vectors = [centres[rng.integers(12)] + rng.standard_normal(24) * rng.choice([0, 0.05, 0.2, 0.3]) for _ in range(300)]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [0.0] * 24), (302, [float("nan")] * 24), (303, [None] + [1.0] * 23), (304, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    units = np.array([v for _, v in rows[:300]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= 0.95
    np.fill_diagonal(close, False)
    groups = brute.groups(range(300), lambda a, b: close[a, b])
    found = embedding_groups.near_duplicate_vectors(frame.union(frame.limit(50))).collect()
    want = {(i, int(close[i].sum()), groups[i], groups[i] == i) for i in range(300)} | {(i, 0, i, True) for i in range(300, 305)}
    assert len(found) == 305 and {tuple(r) for r in found} == want


def test_passes_go_on_while_they_join_groups(spark, monkeypatch):
    """Pairs that one round of passes with a narrow window mostly misses, and copies that crowd the window."""
    monkeypatch.setattr(embedding_groups, "WINDOW", 1)
    rng = np.random.default_rng(2)
    one = rng.standard_normal((150, 24))
    other = one + 0.25 * rng.standard_normal((150, 24))
    vectors = [*np.stack([one, other], 1).reshape(300, 24), *[one[0]] * 50]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    want = brute.groups(range(350), lambda a, b: close[a, b])
    found = {r.vec_id: (r.component_id, r.n_links) for r in embedding_groups.near_duplicate_vectors(frame, 0.9, passes=4).collect()}
    assert found == {i: (want[i], close[i].sum() - 1) for i in range(350)}


def test_target_like_documents_score_higher(spark, docs):
    rows = [(i, ("sun sea sky " if i % 2 else "sky sea sun ") * 20) for i in range(80)] + [(80, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score(frame, frame.where("doc_id % 4 = 1").select("doc_id")).collect()}
    assert min(scores[i] for i in range(1, 80, 2)) > 0 > max(scores[i] for i in range(0, 80, 2)) and scores[80] == 0
    assert language_model.score(docs, frame.limit(0)).count() == docs.count()


def test_order_of_rare_words_counts(spark):
    """Documents differ only in the order of words, none of which is looked up in memory."""
    frame = spark.createDataFrame([(i, ("sun sea sky " if i % 2 else "sky sea sun ") * 20) for i in range(80)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score(frame, frame.where("doc_id % 4 = 1").select("doc_id"), 1, 1).collect()}
    assert min(scores[i] for i in range(1, 80, 2)) > 0 > max(scores[i] for i in range(0, 80, 2))


def test_losses_count_every_word(docs, texts):
    """Scores against a plain computation, whether pairs and words are looked up in memory or dealt out."""
    doubled, wanted = docs.union(docs), docs.where("doc_id % 3 = 0")
    want = brute.losses(texts, {i for i in texts if i % 3 == 0}, language_model.SMOOTHING)
    for frequent in (5, 40, 50_000):
        found = language_model.score(doubled, wanted, 5, frequent).collect()
        assert len(found) == 2 * len(texts)
        for r in found:
            assert (r.n_tokens, r.target_loss, r.background_loss) == pytest.approx(want[r.doc_id], abs=1e-5)


def test_counts_come_back_by_slice(spark, docs, texts, monkeypatch):
    """Tasks that count pairs return a row for each slice of the corpus, not for each document with such a pair."""
    monkeypatch.setattr(language_model, "BUCKET", 100)
    made, buckets, count = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0), language_model._count

    def counted(model):
        run = count(model)

        def observed(table):
            found = run(table)
            made.add(found.num_rows)
            buckets.add(1)
            return found

        return observed

    monkeypatch.setattr(language_model, "_count", counted)
    found = language_model.score(docs.coalesce(1), docs.where("doc_id % 3 = 0"), 5, 40).collect()
    want = brute.losses(texts, {i for i in texts if i % 3 == 0}, language_model.SMOOTHING, copies=1)
    assert len(found) == len(texts) and buckets.value > 10
    assert len(texts) < made.value <= len(texts) + buckets.value
    for r in found:
        assert (r.n_tokens, r.target_loss, r.background_loss) == pytest.approx(want[r.doc_id], abs=1e-5)


def test_preferences_share_their_beginning(spark):
    kind = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "More"), (1, 3, "assistant", "Good"), (2, 0, None, None), (3, 0, "user", "x")]
    rejected = [*chosen[:3], (1, 3, "assistant", "Bad"), (1, 3, "assistant", "Bad"), (2, 0, None, None), (2, 1, "assistant", "y"), (4, 0, "user", "x")]
    found = {r.conv_id: r for r in preferences.format_preferences(spark.createDataFrame(chosen, kind), spark.createDataFrame(rejected, kind)).collect()}
    assert set(found) == {1, 2} and found[1].n_shared == 3 and found[2].n_shared == 1
    assert found[1].prompt.count("<|end|>") == 3 and found[2].chosen == "" and found[2].chosen_mask == []
    span = found[1].rejected_mask[0]
    assert found[1].rejected[span.start : span.end] == "Bad<|end|>\n"


@pytest.mark.parametrize("run", [
    simhash.near_duplicates, repeated_passages.repeat_digests, repeated_passages.remove_repeats, outliers.judge, licenses.scan, mixing.mix,
    lambda d: language_id.identify(d, d), lambda d: piece_tokenizer.encode(d, piece_model()), lambda d: language_model.score(d, d),
    lambda d: embedding_groups.near_duplicate_vectors(d.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))),
])
def test_empty_tables(docs, run):
    assert run(docs.limit(0)).collect() == []
