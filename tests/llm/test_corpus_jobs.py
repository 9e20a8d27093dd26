"""The corpus pipeline, and jobs over a folder of tables, on small tables made up for these tests."""

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from reelhouse.llm import jobs

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SOUNDS = {"en": ["the", "wh", "ing", "ough", "and", "ly"], "de": ["sch", "ung", "ein", "ü", "cht", "der"], "ru": ["ст", "ов", "ени", "про", "ж", "ая"]}


def sentence(r, lang, n):
    return " ".join("".join(r.choices(SOUNDS[lang], k=r.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r, path = random.Random(2), str(tmp_path_factory.mktemp("tables"))
    items = [(i, sentence(r, "en", 25) + ". " + sentence(r, "en", 4)) for i in range(5)]
    texts = [(lang, sentence(r, lang, 60)) for _ in range(20) for lang in SOUNDS]  # 0 to 59
    texts += [(texts[7][0], texts[7][1]), (texts[8][0], texts[8][1] + " end")]  # 60 and 61: an exact and a near copy
    texts += [("en", f"{sentence(r, 'en', 30)} {items[2][1]} {sentence(r, 'en', 30)}"), (None, None), ("en", "12 - 34"), ("en", "")]  # 62 to 65
    rows = [(i, text, lang, "made", len(text or "")) for i, (lang, text) in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts, ids = {d.doc_id: d.text for d in docs.collect()}, set(range(66))
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:3], ({63, 64, 65}, {60, 61}, {62}), strict=True):
        docs, ids = stage(spark, docs, folder), ids - gone
        assert {d.doc_id for d in docs.collect()} == ids and docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert {d.doc_id: d.decoded_sha256 for d in encoded} == {i: hashlib.sha256(texts[i].encode()).hexdigest() for i in ids}


def test_documents_held_out_of_the_language_model_are_labelled(spark, folder):
    lang = {d.doc_id: d.lang for d in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {d.doc_id: d for d in jobs.document_languages(spark, folder).collect()}
    assert found.keys() == lang.keys() and all(d.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, d in found.items())
    held_out = [i for i in range(62) if found[i].held_out]
    assert sum(found[i].lang_pred == lang[i] for i in held_out) >= 0.95 * len(held_out) > 10
    assert {found[i].lang_pred for i in (63, 64, 65)} == {"und"}
