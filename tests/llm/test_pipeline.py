"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random

import tokenizers

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, n_chars long"


def test_unlabelled_documents_with_letters_stay(spark):
    texts = {1: "some words", 2: "\u00e9", 3: "12 !", 4: "", 5: None}
    docs = spark.createDataFrame([(i, t, None, len(t or "")) for i, t in texts.items()], DOCUMENT)
    assert {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, "").collect()} == {1, 2}


def test_rows_with_repeated_or_no_ids_are_treated_each_on_its_own(spark, tmp_path):
    """The addresses are made up for this test."""
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rest = " ".join(f"word{i}" for i in range(30))
    texts = [(None, f"{rest} {item} a@b.example"), (7, f"{item} {rest[::-1]} c@d.example"), (7, "other text"), (7, "Other  text"),
             (3, "other text"), (None, item), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in texts], DOCUMENT)
    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.remove_benchmarks, corpus_pipeline.mask_personal_data):
        docs = stage(spark, docs, str(tmp_path))
    got = {(r.doc_id, r.text and " ".join(r.text.split()), r.n_chars == len(r.text or "")) for r in docs.collect()}
    assert got == {(None, f"{rest} <email>", True), (7, f"{rest[::-1]} <email>", True), (3, "other text", True), (None, None, True)}


def test_documents_become_sequences(spark, tmp_path):
    """One run of all stages: what each one drops or masks is gone, everything else is packed."""
    rng = random.Random(1)
    rest = [" ".join(rng.choices([f"word{i}" for i in range(500)], k=60)) for _ in range(6)]
    item = "one two three four five six seven eight nine ten"
    texts = [rest[0], rest[1], rest[1], f"{rest[2]} {item}", item, f"{rest[3]} a@b.example", "12 !", None, rest[4], rest[5]]
    spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in enumerate(texts)], DOCUMENT) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got: dict[int, list[int]] = {}
    for piece in pieces:
        assert piece.start == len(got.setdefault(piece.doc_id, []))
        got[piece.doc_id] += piece.ids
    want = {0: rest[0], 1: rest[1], 3: rest[2], 5: f"{rest[3]} <email>", 8: rest[4], 9: rest[5]}
    assert {i: plain.decode(ids[:-1]).strip() for i, ids in got.items()} == want
    assert all(ids[-1] == 1 for ids in got.values())
