"""The whole pipeline on small tables made up here, odd texts included."""

import os

import corpus_pipeline
import pytest
from metricwatch.llm.queries import PIECE_MODEL


@pytest.mark.skipif(
    not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), PIECE_MODEL)), reason="needs a SentencePiece model"
)
def test_pipeline_keeps_clean_documents(spark, tmp_path):
    clean = [" ".join(f"w{(i * 37 + j * j) % 997}" for j in range(60)) for i in range(40)]
    insults = ["you vile wretched fool " * 5 + text for text in clean[:12]]
    item = " ".join(f"item{i}" for i in range(12))
    texts = [None, "", *clean, clean[3], clean[3] + " end", *insults, clean[5] + " and then " + item + " " + clean[6]]
    docs = [(i, text, "en", None, len(text or "")) for i, text in enumerate(texts)]
    first_insult = 2 + len(clean) + 2
    labels = [(i, 1, int(first_insult <= i < first_insult + len(insults))) for i in range(len(texts) - 1)]
    for name, rows, schema in [
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars int"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [("t1", item), ("t2", None)], "item_id string, text string"),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {row["doc_id"]: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    gone = {2 + len(clean), 3 + len(clean), *range(first_insult, first_insult + len(insults))}
    assert kept.keys() == set(range(len(texts))) - gone
    assert kept[0]["n_pieces"] == kept[1]["n_pieces"] == 0 and all(row["parity"] for row in kept.values())
