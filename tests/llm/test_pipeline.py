"""The corpus pipeline on a small invented corpus with odd rows and a column that clashes with its own."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int, words: int) -> str:
    """Words made up for the test."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


def test_stages_keep_clean_documents(spark, tmp_path):
    clean = {n: prose(n, 80) for n in range(40)}
    item = prose(900, 50)
    texts = clean | {
        100: clean[3], 101: clean[4] + " more", 102: f"{prose(901, 30)} {item} {prose(902, 30)}", 103: None, 104: "", 105: f"{prose(903, 40)} write to a.b@example.org",
    }
    rows = [(n, text, "en", "ab"[n % 2], len(text or ""), "clash") for n, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, mix string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(n, 1, 0) for n in range(0, 40, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    result = {row["doc_id"]: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not {100, 101, 102} & result.keys()
    assert "example.org" not in result[105]["text"] if 105 in result else True
    assert all(row["text"] == clean[n] for n, row in result.items() if n in clean)
    words = sum(len((text or "").split()) for n, text in texts.items() if n not in (100, 101, 102))
    assert abs(sum(row["mix"]["taken"] for row in result.values()) - words) <= 0.05 * words
