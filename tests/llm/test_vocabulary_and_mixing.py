"""Phrases, spelling variants and source mixes on small texts made up here, against plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from metricwatch.llm.collocations import RANGES, _hashes, _packed, _spelled, collocations, find_phrases, frequent_phrases
from metricwatch.llm.mixing import mix_sources
from metricwatch.llm.spelling import INDEX_WORDS, near_pairs, spelling_variants
from metricwatch.llm.surrogates import draw_surrogates

COMMON = ["river", "bank", "old", "Stone", "bridge", "of", "the", "crème", "über"]


def made_up_texts():
    chance = random.Random(5)
    texts = [None, "", " \t\n", "one", ". , !", "x " * 30_000, "the\tthe  the. the the\x0bthe"]
    for _ in range(60):
        words = [chance.choice(COMMON) + chance.choice(["", "", "", ",", ".", "\n", "\t"]) for _ in range(80)]
        texts.append(" ".join([*words, "old stone bridge", *words[:20]]))
    return texts + texts[-3:]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns carry names that the operators use themselves.
    rows = [(i, text, [None, "en", "de"][i % 3], [None, "a", "b", "é"][i * i % 4], 7, "x") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, word string").repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def counted_phrases(rows):
    counts, words_of = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts, words_of


def test_collocations_match_plain_counts(docs):
    support, top = 20, 15
    counts, words_of = counted_phrases(docs.select("text", "lang").collect())
    expected = []
    for lang, found in counts.items():
        frequent = {phrase: n for phrase, n in found.items() if n >= support and len(phrase) > 1}
        hidden = {
            longer[i : i + size]
            for longer, n in frequent.items() for size in range(2, len(longer)) for i in range(len(longer) - size + 1)
            if n >= found[longer[i : i + size]]
        }
        scored = []
        for phrase in frequent.keys() - hidden:
            a, n = frequent[phrase], words_of[lang]
            cuts = [(1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    result = collocations(docs, support, top)
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, result.collect())) == sorted(expected) and len(expected) > 20
    assert collocations(docs.where("doc_id < 0")).count() == 0


def test_rare_phrases_are_handed_on_packed(spark):
    # 3,000 made-up words that meet only once; the few rows are ranges of hashes, not phrases.
    texts = spark.createDataFrame([("en", " ".join(f"w{i}" for i in range(3000)) + " the end" * 30)], "lang string, text string")
    hashes, counts = np.unique(find_phrases(texts.toArrow().to_batches()[0], 2).found[1][0], return_counts=True)
    rows = _packed(hashes, counts)
    assert len(hashes) > 3000 and rows.num_rows <= RANGES
    assert b"".join(rows.column(1).to_pylist()) == hashes.tobytes()
    assert _packed(hashes, counts, short=True).nbytes < 0.6 * rows.nbytes
    assert {row["phrase"]: row["n"] for row in frequent_phrases(texts, 30).where("phrase is not null").collect()} == {
        "the": 30, "end": 30, "the end": 30,
    }


def test_a_task_hands_on_each_phrase_once():
    # Made-up text that comes in many batches takes no more room than in one.
    texts = [" ".join(f"w{i}" for i in range(start, start + 300)) for start in range(0, 3000, 300)]
    batch = pa.record_batch({"lang": ["en", "de"] * 5, "text": texts})
    everything = np.full(1 << 24, 255, np.uint8)
    for hand_on, table in ((_hashes, None), (_hashes, everything), (_spelled, everything)):
        once, often = (list(hand_on(iter([batch] * times), table)) for times in (1, 20))
        assert sum(rows.nbytes for rows in often) == sum(rows.nbytes for rows in once) > 0
        assert sum(rows.num_rows for rows in often) <= 2 * RANGES


def differ_by_one(one, other):
    short, long = sorted((one, other), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def words_with_slips():
    chance = random.Random(9)
    words = {"".join(chance.choice("abé") for _ in range(chance.randint(1, 7))) for _ in range(150)}
    return sorted(words | {"a" * 300, "a" * 301})


@pytest.mark.parametrize("index_words", [INDEX_WORDS, 4])
def test_near_pairs_match_all_pairs(spark, monkeypatch, index_words):
    # With few words to an index, groups are divided and searched part by part.
    monkeypatch.setattr("metricwatch.llm.spelling.INDEX_WORDS", index_words)
    words = words_with_slips()
    found = near_pairs(spark.createDataFrame([(word, len(word)) for word in words], "word string, n long"))
    expected = {(a, b, len(b)) for a in words for b in words if differ_by_one(a, b)}
    rows = [tuple(row) for row in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_spelling_variants_lead_to_the_most_common_form(spark, docs):
    counts = {"received": 250, "receved": 50, "receve": 10, "recieved": 5, "reserve": 50, "received2": 5, "naïvely": 30, "naivelÿ": 6}
    texts = [(None, 1), ("", 1), *((word.capitalize() + ". ", n) for word, n in counts.items())]
    rows = spelling_variants(spark.createDataFrame([(text and text * n, 0) for text, n in texts], "text string, word int"))
    found = {row["word"]: (row["n"], row["n_near"], row["form"], row["form_n"], row["root"]) for row in rows.collect()}
    assert found == {
        "received": (255, 1, None, None, "received"),
        "receved": (50, 3, "received", 255, "received"),
        "receve": (10, 1, "receved", 50, "received"),
        "recieved": (5, 1, "receved", 50, "received"),
        "reserve": (50, 0, None, None, "reserve"),
        "naïvely": (30, 0, None, None, "naïvely"),
        "naivelÿ": (6, 0, None, None, "naivelÿ"),
    }
    assert spelling_variants(docs.where("doc_id < 0")).count() == 0


def test_short_addresses_never_run_out_of_surrogates(spark):
    # Two letters that may change have 676 surrogates of the same length.
    values = spark.range(1000).selectExpr("'email' AS kind", "concat('a@b.x', id, '.org') AS value")
    made = [row["made"] for row in draw_surrogates(values, b"key").collect()]
    assert len(set(made)) == len(made) == 1000


def plain_targets(sizes, shares, repeats=3):
    targets, free, left = {}, set(sizes), sum(sizes.values())
    while free:
        total = sum(shares[s] for s in free)
        full = {s for s in free if left * shares[s] >= repeats * sizes[s] * total}
        if not full:
            return targets | {s: left * shares[s] / total for s in free}
        targets |= {s: repeats * sizes[s] for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        free -= full
    return targets


def test_mix_meets_targets_in_whole_passes(spark, docs):
    shares = {None: 5, "a": 1, "b": 2, "é": 60}
    table = spark.createDataFrame(list(shares.items()), "source string, share int")
    weights = docs.selectExpr("doc_id", "IF(doc_id % 2 = 0, 50D, CAST(NULL AS DOUBLE)) AS weight")
    mixed = mix_sources(docs, table, weights)
    again = mix_sources(docs.repartition(5), table, weights)
    rows = [row.asDict() for row in mixed.join(docs.select("doc_id", "text", "source"), "doc_id").collect()]
    assert len(rows) == docs.count() and sorted(mixed.collect()) == sorted(again.collect())
    by_source = defaultdict(list)
    for row in rows:
        assert row["size"] == len(re.findall("[^ \t-\r]+", row["text"] or ""))
        by_source[row["source"]].append(row)
    targets = plain_targets({s: sum(r["size"] for r in own) for s, own in by_source.items()}, shares)
    for source, own in by_source.items():
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert all(r["target"] == pytest.approx(targets[source]) for r in own)
        assert abs(sum(r["taken"] for r in own) - targets[source]) <= max(r["size"] for r in own) / 2
        times = {r["taken"] / r["size"] for r in own if r["size"]}
        assert max(times) <= 3 and max(times) - min(times) <= 1 and all(t == int(t) for t in times)
    assert mix_sources(docs.where("doc_id < 0"), table).count() == 0


def test_heavier_documents_are_drawn_first(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'one two' AS text", "IF(id < 2000, 'x', 'y') AS source")
    shares = spark.createDataFrame([("x", 1), ("y", 3)], "source string, share int")
    weights = docs.selectExpr("doc_id", "IF(doc_id % 2 = 0, 4, 1) AS weight")
    taken = mix_sources(docs, shares, weights).where("doc_id < 2000 AND taken > 0")
    heavy, light = taken.where("doc_id % 2 = 0").count(), taken.where("doc_id % 2 = 1").count()
    # Half of the source is drawn: shares 1 - x^4 and 1 - x that sum up to one.
    assert heavy + light == 1000 and 680 < heavy < 770
