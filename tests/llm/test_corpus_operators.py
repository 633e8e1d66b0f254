"""Corpus operators on small rows that are made up here, compared with plain Python."""

import hashlib
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from metricwatch.llm import language, near_duplicates, neighbours, quality, toxicity
from metricwatch.llm.benchmark_overlap import benchmark_overlap, hit_words, without_benchmark
from metricwatch.llm.hashed_terms import label_shares, labelled_sample, read_sample
from metricwatch.llm.main_text import extract_main_text, main_text
from metricwatch.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from metricwatch.llm.neighbours import nearest_neighbours
from metricwatch.llm.pieces import encode_pieces
from metricwatch.llm.repeated_passages import without_repeated_passages
from metricwatch.llm.storage import stored
from metricwatch.llm.surrogates import find_entities, replace_personal_data

WORDS = np.array([f"w{i}" for i in range(400)])


def sentence(seed, count):
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


def odd_texts():
    """Null, empty, blank, short, repeated, nearly repeated and very long texts."""
    base = sentence(1, 200).split(" ")
    near = [*base[:100], "changed", *base[101:]]
    texts = [None, "", " \n\t", "one", "One", "one two three", " ".join(base), " ".join(base), " ".join(near)]
    return [*texts, sentence(2, 30) + " " + " ".join(base[50:90]), sentence(3, 30_000), sentence(4, 60), "é" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns carry names that the operators use themselves.
    rows = [(i, text, i, "x") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id long, _hit_id string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def shingles(text, size):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, nothing):
    sets = [shingles(text, 5) for text in odd_texts()]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = by_id(near_duplicate_groups(docs))
    assert [found[i]["component_id"] for i in range(len(sets))] == group
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and set(by_id(kept)) == set(group)
    assert near_duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize(("few", "rounds"), [(near_duplicates.FEW_APART, 2), (-1, 3)])
def test_near_duplicates_search_by_chance_only_while_it_pays(docs, monkeypatch, few, rounds):
    purposes = []
    monkeypatch.setattr(near_duplicates, "FEW_APART", few)
    monkeypatch.setattr(near_duplicates, "stored", lambda frame, purpose: purposes.append(purpose) or stored(frame, purpose))
    found = by_id(near_duplicate_groups(docs))
    assert purposes.count("pairs") == rounds
    assert [found[i]["component_id"] for i in (3, 4, 6, 7, 8)] == [3, 3, 6, 6, 6]


def test_near_duplicates_hash_few_texts_at_once():
    texts = [sentence(i, 30_000) for i in range(40)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array(texts)], ["doc_id", "text"])
    for batches in (near_duplicates._band_batches(5), near_duplicates._bit_batches(5)):
        parts = [part.num_rows for part in batches(iter([batch]))]
        assert sum(parts) == 40 and max(parts) * len(texts[0]) < 3 << 20


def test_repeated_passages_match_brute_force(docs, nothing):
    first, expected = {}, {}
    for i, text in enumerate(odd_texts()):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), i) < i:
                gone.update(range(at, at + 13))
        kept = " ".join(word for at, word in enumerate(words) if at not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    found = by_id(without_repeated_passages(docs))
    assert {i: tuple(row)[1:] for i, row in found.items()} == expected
    assert without_repeated_passages(nothing).count() == 0


def test_benchmark_words_match_brute_force(spark, docs, nothing):
    base = sentence(1, 200).split(" ")
    rows = [("b", " ".join(base[10:40])), ("a", " ".join(base[30:55])), ("short", "One, TWO"), ("none", "?!"), ("null", None)]
    items = spark.createDataFrame(rows, "item_id string, text string")
    windows = {}
    for name, text in rows:
        words = re.findall("[0-9a-z]+", (text or "").lower())
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(name)
    found = by_id(benchmark_overlap(docs, items).withColumn("n_hit", hit_words()))
    for i, text in enumerate(odd_texts()):
        words = re.findall("[0-9a-zé]+", (text or "").lower())
        hit, names = set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    names |= windows[tuple(words[at : at + size])]
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"]) == (len(words), len(hit), sorted(names))
    clean = by_id(without_benchmark(docs, items))
    assert clean[0]["text"] is None and clean[11]["text"] == odd_texts()[11]
    assert clean[5]["text"] == " three" if 5 in clean else True
    assert without_benchmark(docs, items).columns == docs.columns
    assert benchmark_overlap(docs, items.where("item_id is null")).where("size(hit_ranges) > 0").count() == 0
    assert benchmark_overlap(nothing, items).count() == 0


def held_out_accuracy(module, terms, texts, labels):
    half = len(texts) // 2
    model = module.learn(terms(texts[:half]), labels[:half])
    return ((module.scores(terms(texts[half:]), model) >= 0.5) == labels[half:]).mean()


def test_classifiers_on_held_out_rows(spark, docs, nothing):
    labels = np.array([i % 3 == 0 for i in range(600)], float)
    plain = [sentence(100 + i, 40) for i in range(600)]
    junk = [text.replace(" ", " | ") if label == 0 else text for text, label in zip(plain, labels)]
    assert held_out_accuracy(quality, quality.word_ngrams, [t.encode() for t in junk], labels) > 0.97
    # Only both marks together are toxic here; either alone is not.
    marks = [["", "badword", "people"][i % 3] for i in range(600)]
    both = [f"{text} badword people" if label else f"{text} {mark}" for text, label, mark in zip(plain, labels, marks)]
    assert held_out_accuracy(toxicity, toxicity.terms, [t.encode() for t in both], labels) > 0.95
    known = spark.createDataFrame([(6, 1, None), (9, 0, 1), (10, 0, 0)], "doc_id long, quality int, toxic int")
    for fit, score in ((quality.fit_quality, quality.with_quality), (toxicity.fit_toxicity, toxicity.with_toxicity)):
        for labelled in (known, known.where("doc_id < 0")):
            found = by_id(score(docs, fit(docs, labelled)))
            assert len(found) == len(odd_texts()) and all(0 <= row["score"] <= 1 for row in found.values())
        assert score(nothing, fit(docs, known)).count() == 0
    assert read_sample([]).num_rows == 0
    assert toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, known), 2.0).columns == docs.columns


def test_insults_that_count_beside_a_group_only():
    """Made-up rows: a group's name is no commoner in toxic rows, but turns a mild word into an insult."""

    def rows(seed, count):
        chance = np.random.default_rng(seed)
        texts, labels, pairs = [], [], []
        for place in chance.random(count).tolist():
            mild, group, slur = place < 0.16, 0.06 <= place < 0.085 or place > 0.16 and chance.random() < 0.32, place < 0.06
            marks = ["slur"] * slur + ["mild"] * (mild and not slur) + ["group"] * group
            texts.append(" ".join([*chance.choice(WORDS, 30), *marks]).encode())
            labels.append(float(place < 0.085))
            pairs.append(0.06 <= place < 0.085)
        return toxicity.terms(texts), np.array(labels), np.array(pairs), np.array([b"group" in text for text in texts])

    learned, labels, _, grouped = rows(1, 6000)
    assert labels[grouped].mean() < 1.2 * labels.mean()
    held_out, truth, pairs, _ = rows(2, 3000)
    found = toxicity.scores(held_out, toxicity.learn(learned, labels)) >= 0.5
    assert found[pairs].mean() > 0.9 and (found == truth).mean() > 0.98


def test_rare_labels_are_learned_from_large_tables(spark):
    assert label_shares(0, 0, 100) == (1, 1) and label_shares(30, 40, 100) == (1, 1)
    assert label_shares(10**12, 10, 100) == (90 / 10**12, 1) and label_shares(400, 10**6, 100) == (1 / 8, 50 / 10**6)
    labels = spark.range(20_000).selectExpr("id as doc_id", "if(id < 40, 1, 0) as toxic")
    docs = spark.range(20_000).selectExpr("id as doc_id", "'text' as text")
    sample, surplus = labelled_sample(docs, labels, "toxic", 400)
    counts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    assert counts[1.0] == 40 and 280 < counts[0.0] < 440 and abs(surplus - np.log(19_960 / 360)) < 1e-9


def test_languages_and_spans(spark):
    english, german = "the cat and the dog were there with this thing", "der hund und die katze sind nicht auf dem dach"
    greek = "η γάτα και ο σκύλος είναι στο σπίτι"
    rows = [(i, " ".join([text] * 5), lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de"), (greek, "el")] * 5)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [english, german.upper(), greek, f"{english} {english} {german}", "12 %", None, ""]
    found = by_id(language.with_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model))
    assert [found[i]["lang_pred"] for i in range(7)] == ["en", "de", "el", "en", "und", "und", "und"]
    assert [tuple(span) for span in found[3]["spans"]] == [("en", 20), ("de", 30)]
    nobody = language.fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    found = language.with_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), nobody)
    assert {row["lang_pred"] for row in found.collect()} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(i, "one two", "rare" if i < 3 else "a" if i < 9000 else "b") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.fit_languages(docs, 50).languages == ["a", "b", "rare"]
    assert language.fit_languages(docs.where("doc_id < 0"), 50).languages == []
    assert [language.rows_for_each(counts, 100) for counts in ([], [30, 40], [10, 500, 900], [400] * 200)] == [100, 100, 45, 1]


def test_best_path_is_the_best_of_all_paths():
    scores = np.random.default_rng(5).normal(0, 3, (6, 2)).astype(np.float32)
    path = language.best_paths(scores, np.array([0, 6, 6]), 2.0)

    def value(labels):
        return sum(scores[i, label] for i, label in enumerate(labels)) - 2.0 * sum(a != b for a, b in zip(labels, labels[1:]))

    assert value(path) == pytest.approx(max(value([code >> i & 1 for i in range(6)]) for code in range(64)), abs=1e-4)


def test_nearest_neighbours_find_the_nearest(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(400, 16))
    vectors[100:120] = vectors[7]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for query in range(0, 400, 50):
        near = np.round(unit @ unit[query], 12)
        near[query] = -2
        expected = np.lexsort((np.arange(400), -near))[:5].tolist()
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        right += len(set(expected) & {vec for _, vec in own})
    assert right >= 36
    assert nearest_neighbours(frame.where("vec_id in (0, 1, 1001)"), F.col("vec_id") == 0).count() == 1


@pytest.mark.parametrize("limit", [None, 4096])
def test_no_nearest_neighbour_is_missed_in_tight_groups(spark, monkeypatch, limit):
    for name in ("SAMPLE_BYTES", "PART_BYTES", "QUERY_BYTES") if limit else ():
        monkeypatch.setattr(neighbours, name, 4 * limit if name == "SAMPLE_BYTES" else limit)
    random = np.random.default_rng(8)
    vectors = np.repeat(random.normal(size=(12, 24)), 60, axis=0) + 1e-4 * random.normal(size=(720, 24))
    vectors = random.permutation(np.concatenate([vectors, random.normal(size=(280, 24))]))
    sizes = np.where(np.arange(1000) % 7 == 0, 1e-170, np.where(np.arange(1000) % 11 == 0, 1e170, 1.0))
    frame = spark.createDataFrame([(i, (v * s).tolist()) for i, (v, s) in enumerate(zip(vectors, sizes))], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") % 10 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    expected = {(q, rank, int(i)) for q in range(0, 1000, 10) for rank, i in enumerate(np.argsort(-near[q])[:5], 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == expected
    assert all(r["score"] == pytest.approx(near[r["query_id"], r["vec_id"]], abs=1e-12) for r in found)


def test_surrogates_keep_form_and_coreference(spark):
    # All names, numbers and addresses here are made up for the test.
    texts = [
        "Mr John Smith wrote to john.s@mail.example.com, +1 (017) 555-7713.",
        "Mrs Smith: JOHN.S@MAIL.EXAMPLE.COM, 4111 1111 1111 1111 and 4111111111111111 from 10.1.2.3",
        "госпожа Анна Иванова",
        "nothing here but 12 words, 3.14 and 2024-05-06",
        None,
        "",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(replace_personal_data(frame, b"key"))
    assert [found[i]["text"] for i in (3, 4, 5)] == texts[3:]
    assert [found[i]["n_replaced"] > 0 for i in range(6)] == [True, True, True, False, False, False]
    old, new = ([list(find_entities(t)) for t in (texts[1], found[1]["text"])])
    assert [kind for _, _, kind, _ in old] == [kind for _, _, kind, _ in new]
    assert new[2][3] == new[3][3] != old[2][3]
    surname = re.search(r"Mrs (\w+)", found[1]["text"])[1]
    assert surname != "Smith" and f" {surname} wrote" in found[0]["text"]
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", found[0]["text"])
    clashing = frame.selectExpr("*", "1 as _found_id", "2 as _made")
    assert replace_personal_data(clashing, b"key").columns == [*clashing.columns, "n_replaced"]
    assert re.fullmatch("госпожа [А-Я][а-я]+ [А-Я][а-я]+ова", found[2]["text"])


def test_no_part_of_a_titled_name_stays(spark):
    # All names here are made up for the test.
    texts = [
        "Mr McDonald, Mrs O'Brien's son and Ms Smith-Jones met Mr SMITH. Then Smith and McDonald left.",
        "Mr J. Miller saw Mr John Paul Walker. J. Miller and Paul did not. Prof. Dr. Anna Weber, Weber's aide.",
        "Miller before Mr. Miller wrote to miller@mail.example.com",
        "Ms Anna Weber",
        "Smith and Miller without a title stay. The Doctor is in.",
    ]
    found = by_id(replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"key"))
    new = [found[i]["text"] for i in range(len(texts))]
    assert not re.search("donald|brien|smith|jones|miller|john|paul|walker|anna|weber|J[.]", " ".join(new[:4]), re.I)
    first = re.fullmatch(r"Mr (\w+), Mrs \w+'s son and Ms (\w+)-\w+ met Mr ([A-Z]+)[.] Then (\w+) and (\w+) left[.]", new[0])
    assert first[1] == first[5] and first[2] == first[4] == first[3].capitalize()
    assert re.search(r"Dr[.] (\w+ \w+),", new[1])[1] == new[3].removeprefix("Ms ")
    assert new[4] == texts[4]


def test_main_text_leaves_out_side_matter(spark):
    page = """<html><head><title>t</title><script>"</p>"</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="content"><h1>Head &amp; line</h1><p>One, two  <b>three</b><p>Four<br>five &lt;x&gt;
      <div class="cookie-notice">We use cookies</div><form>Mail</form></div>
      <section id=comments><p>Nice, very, very nice</p></section><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Head & line One, two three Four five <x>"
    frame = spark.createDataFrame([(1, "u", page), (2, "v", None), (3, None, "")], "page_id long, url string, html string")
    assert sorted(row["n_chars"] for row in extract_main_text(frame).collect()) == [0, 0, len(main_text(page))]


def test_layout_wrappers_hold_the_article():
    story, replies = "<p>One, two, three and four.</p>" * 3, "<p>Nice, very, very nice.</p>" * 9
    for name in ("content has-sidebar", "no-sidebar", "elementor-widget-container", "sidebar-layout"):
        page = f"<body><div class='{name}'><article>{story}</article><div class=sidebar>More</div></div></body>"
        assert main_text(page) == " ".join(["One, two, three and four."] * 3)
    page = f"<body><main><div class=post>{story}</div><section id=comments>{replies}</section></main></body>"
    assert main_text(page) == " ".join(["One, two, three and four."] * 3)


def test_short_parts_beside_a_long_one_stay():
    body = "<p>" + "Words, and more of them. " * 20 + "</p>"
    assert main_text(f"<body><div><p>Lead</p><div>{body * 9}</div></div></body>").startswith("Lead Words")
    page = f"<body><article><section>{body * 9}</section><section><h3>End</h3><p>Short.</p></section></article></body>"
    assert main_text(page).endswith("them. End Short.")


def test_pieces_match_the_original_library(docs, nothing):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*odd_texts(), "  two  spaces ", "日本 🎉 x"]
    found = by_id(encode_pieces(docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model))
    for i, text in enumerate(texts):
        assert found[i]["piece_ids"] == original.encode(text or "") and found[i]["round_trip"] and found[i]["parity"]
    assert encode_pieces(nothing, model).count() == 0
