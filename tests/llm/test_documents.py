"""Text operators on small documents made up for these tests, against brute force and the libraries."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import byte_bpe, chunks, decontamination, language_id, near_duplicates, sharding, token_files, words

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, score double, class string"
#: Two words whose polynomials modulo 2 ** 64 agree, made up to collide.
TWINS = ["".join("ab"[i.bit_count() & 1 ^ k] for i in range(1024)) for k in (0, 1)]
ODD = [*TWINS, None, "", " ", "\n\t ", "word", "A  b", "a\t  b \n\n c  ", "　 x  y", "it's 12½ 中文 日本", "\x00 \x1c a", "...", "end.Next a.b's, x_y!? don't \x85 z;", "x" * 5000, "naïve \U0001f600 café " * 3000]


def made_texts() -> list[tuple]:
    """Random words in a hundred texts, near copies of some, repeated rows and odd texts."""
    r = random.Random(4)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(400)]
    texts = [r.choices(words, k=r.randint(3, 120)) for _ in range(100)]
    for t in texts[:40]:
        for _ in range(3):
            copy = list(t)
            copy[r.randrange(len(copy))] = "changed"
            texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(1000 + i, t) for i, t in enumerate(ODD)]
    rows += [(5, rows[5][1]), (5, "another text with the same id as the fifth one"), (None, rows[7][1]), (None, None)]
    return [(i, t, None, 0.5, "extra") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_texts(), SCHEMA).repartition(3)


def key(row):
    return tuple((x is None, x) for x in row)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_are_the_components_of_similar_pairs(spark, docs, percent, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FAMILY_LIMIT", 2_000)  # so that families are cut into blocks
    monkeypatch.setattr(near_duplicates, "BUCKET_LIMIT", 3)
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    want = []
    for g, (i, s) in zip(group, rows, strict=True):
        ids = [d for h, (d, _) in zip(group, rows, strict=True) if h == g and d is not None]
        first = min(ids, default=None)
        want.append((i, len(s), first, i == first))
    got = [tuple(r)[:4] for r in near_duplicates.near_duplicate_groups(docs, percent / 100).collect()]
    assert sorted(got, key=key) == sorted(want, key=key)


def test_each_class_brings_one_text_when_ids_are_missing_or_repeated(spark, monkeypatch):
    real = near_duplicates._by_full_sets

    def checked(threshold):
        link = real(threshold)

        def run(rows):
            assert len(rows) <= 40, "more texts than classes"
            return link(rows)

        return run

    monkeypatch.setattr(near_duplicates, "_by_full_sets", checked)
    texts = [" ".join(f"w{i}x{k}" for k in range(60 + more)) for i in range(20) for more in (0, 1)]
    rows = [(i, t) for n, t in enumerate(texts) for i in ([None] * 3 if n < 20 else [7])]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=key) == [(7, 7)] * 20 + [(None, None)] * 60


def test_one_document_of_each_group_stays_with_its_columns(docs):
    left = near_duplicates.without_near_duplicates(docs, 0.8)
    assert left.columns == docs.columns
    groups = near_duplicates.near_duplicate_groups(docs, 0.8).where("kept").select("doc_id").distinct()
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in groups.collect()}


def test_columns_named_like_ours_survive(docs):
    named = docs.withColumn("_key", F.lit("mine")).withColumn("key", F.lit("own")).withColumn("possible", F.lit(5))
    left = near_duplicates.without_near_duplicates(named)
    assert left.columns == named.columns and {(r._key, r.key, r.possible) for r in left.collect()} == {("mine", "own", 5)}


def test_long_words_made_to_collide_differ():
    # Complementary Thue-Morse words, whose polynomials modulo 2 ** 64 are equal whatever the factor.
    one = "".join("ab"[i.bit_count() & 1] for i in range(2048))
    two = one.translate(str.maketrans("ab", "ba"))
    texts = pa.array([one, two, one.upper() + " " * 400, "x" + " " * 400, "X"])
    data, offsets = words.text_bytes(texts)
    found = words.keys(data, words.word_starts(data, offsets), words.byte_values())
    assert found[0] != found[1] and found[0] == found[2] and found[3] == found[4]


def test_odd_sketches_estimate_high_similarities():
    r = np.random.default_rng(1)
    for shared in (800, 900, 950):
        a, b = r.integers(0, 2**63, (2, 1000), dtype=np.uint64)
        b[:shared] = a[:shared]
        ones = np.bitwise_count(near_duplicates.odd_sketch(near_duplicates.minhash(a)) ^ near_duplicates.odd_sketch(near_duplicates.minhash(b))).sum()
        assert abs(near_duplicates.estimated_similarity(ones) - shared / (2000 - shared)) < 0.1


def test_byte_bpe_gives_the_ids_of_the_ranks_and_decodes_them(docs):
    tokens = byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    want = sorted(((r.doc_id, library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect()), key=key)
    got = byte_bpe.decode(byte_bpe.encode(docs, tokens), tokens).collect()
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in got), key=key) == want
    digests = byte_bpe.round_trip_digests(docs, tokens).collect()
    assert sorted((r.decoded_sha256 for r in digests)) == sorted(hashlib.sha256(t).hexdigest() for _, _, t in want)


def test_token_files_hold_every_document_in_order(spark, docs, tmp_path):
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as f:
        tokenizer = f.read()
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    token_files.write_token_files(docs, tokenizer, str(tmp_path / "file"))
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "file")).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    want = [(r.doc_id, np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in docs.collect()]
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=key) == sorted(want, key=key)


def test_a_full_chunk_store_looks_up_and_learns_without_sorting(monkeypatch):
    def tokenize(chunks):  # an id for every character
        return np.array([len(c) for c in chunks]), np.array([ord(x) for c in chunks for x in c], np.uint32)

    store, sort, sorted_items = chunks.ChunkIds(tokenize), np.argsort, []
    monkeypatch.setattr(np, "argsort", lambda a, *args, **kwargs: sorted_items.append(len(a)) or sort(a, *args, **kwargs))
    for text in (" ".join(f"w{i}" for i in range(70_000)), "w5 w69999 new w5", "", " ".join(f"v{i}" for i in range(70_000))):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, at = store.encode(data, np.array([0, len(data)]))
        assert "".join(map(chr, ids)) == text and at.tolist() == [0, len(text)]
    assert not sorted_items  # the store once sorted all it knew whenever it met a new chunk
    monkeypatch.setattr(chunks, "KNOWN_CHUNKS", 100)  # more than that in one text are still learnt
    assert len(store.encode(data, np.array([0, len(data)]))[0]) == len(text)


def test_token_frequencies_are_counted_with_the_blocks(docs):
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as f:
        blocks = token_files.token_blocks(docs, f.read()).collect()
    for b in blocks:
        assert dict(zip(b.tokens, b.counts, strict=True)) == Counter(np.frombuffer(b.ids, "<u4").tolist())


def test_equal_texts_share_a_shard_and_shards_are_even(docs):
    rows = sharding.shard_documents(docs, 8).collect()
    texts = sorted((len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert sorted((r.size, r.text_crc32) for r in rows) == texts
    together, load, slots = {}, {}, {}
    for r in rows:
        assert together.setdefault((r.size, r.text_crc32), r.shard) == r.shard or r.text_crc32 == 0  # NULL and empty are two groups
        load[r.shard] = load.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.least_loaded([(1, 5), (2, 5), (3, 4), (4, 3), (5, 3)], 2) == {1: 0, 2: 1, 3: 0, 4: 1, 5: 1}


def test_languages_are_told_apart_and_mixed_text_is_cut(spark):
    # Made-up sentences in three languages; Greek has a script of its own.
    english, german, greek = "the house and the garden are here with them", "das haus und der garten sind hier mit ihnen", "το σπίτι και ο κήπος είναι εδώ"
    model = language_id.train(spark.createDataFrame([(english, "en"), (german, "de"), (greek, "el"), (None, "en"), ("x", None)], "text string, lang string"))
    texts = [(1, english), (2, "der garten und das haus"), (3, "κήπος"), (4, None), (5, "12 ..."), (6, f"{english}. {greek}"), (7, "слово")]
    got = {r.doc_id: r for r in language_id.label_languages(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", "el", "und", "und"]
    assert [(s.lang, texts[5][1][s.begin:s.end]) for s in got[6].spans] == [("en", english), ("el", greek)]
    assert got[7].lang_pred in model.languages and got[4].score == 0
    kept = language_id.with_known_language(spark.createDataFrame([(*t, 1.0) for t in texts], "doc_id long, text string, score double"), model)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 6, 7]


def test_best_path_pays_for_every_change():
    scores = np.log(np.array([[0.9, 0.1], [0.4, 0.6], [0.9, 0.1], [0.1, 0.9]], np.float32))
    assert language_id.best_path(scores, np.array([0, 0, 0, 1]), 2.0).tolist() == [0, 0, 0, 1]
    assert language_id.best_path(scores, np.array([0, 0, 0, 1]), 0.0).tolist() == [0, 1, 0, 1]


def test_copied_and_paraphrased_benchmark_items_are_found(spark):
    r = random.Random(8)
    words = ["".join(r.choices("abcdefghijklmnop", k=r.randint(3, 8))) for _ in range(3000)]

    def text(n):
        return " ".join(r.choices(words, k=n))

    items = [(i, text(20) + ". " + text(5) + ".") for i in range(12)] + [(50, None), (51, "...")]
    docs = [(i, text(200)) for i in range(60)] + [(100, text(77) + " " + items[3][1].upper() + " " + text(50)), (101, None), (102, "")]
    changed = items[5][1].split()
    changed[3:19:3] = ["other"] * len(changed[3:19:3])
    docs.append((103, text(40) + " " + " ".join(changed) + " " + text(9)))
    frame, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated_passages(frame, benchmark).collect()
    assert sorted((f.doc_id, f.item_id, f.kind) for f in found) == [(100, 3, "copy"), (103, 5, "paraphrase")]
    left = decontamination.without_contaminated(frame, benchmark)
    assert {d[0] for d in docs} - {d.doc_id for d in left.collect()} == {100, 103}


def test_short_paraphrases_between_other_items_are_found(spark):
    r = random.Random(3)
    words = ["".join(r.choices("abcdefghijklmnop", k=r.randint(5, 9))) for _ in range(2000)]
    items = [(i, " ".join(r.choices(words, k=12)) + ". " + " ".join(r.choices(words, k=3))) for i in range(60)]
    docs = [(1000 + i, " ".join(r.choices(words, k=300))) for i in range(100)]
    want = []
    for i in range(0, 60, 3):
        changed = items[i + 1][1].split()
        for at in r.sample(range(12), 6):  # 9 of 15 words stay
            changed[at] = "other"
        docs.append((i, " ".join([items[i][1], *changed, items[i + 2][1]])))
        want += [(i, i, "copy"), (i, i + 1, "paraphrase"), (i, i + 2, "copy")]
    frame, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated_passages(frame, benchmark).collect()
    assert sorted((f.doc_id, f.item_id, f.kind) for f in found) == want


def test_an_item_in_half_of_all_passages_is_found_in_each(spark):
    r = random.Random(5)
    words = ["".join(r.choices("abcdefghijklmnop", k=r.randint(5, 9))) for _ in range(500)]
    items = [(i, " ".join(r.choices(words, k=14)) + ".") for i in range(20)]
    docs = [(i, items[0][1] if i % 2 else " ".join(r.choices(words, k=30))) for i in range(200)]
    frame, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated_passages(frame, benchmark).collect()
    assert sorted((f.doc_id, f.item_id, f.kind) for f in found) == [(i, 0, "copy") for i in range(1, 200, 2)]


def test_paraphrases_need_the_answer_of_items_that_have_one(spark):
    items = [(1, "a1 a2 a3 a4 a5 a6 a7 a8 a9 a10"), (2, "b1 b2 b3 b4 b5 b6 b7 b8? b9 b10"), (3, "c1 c2 c3 c4 c5 c6 c7 c8\nc9 c10")]
    docs = [(1, "a1 a2 a3 x a5 a6 x a8 a9 x"), (2, "b1 b2 x b4 x b6 b7 x b9 b10"), (3, "c1 c2 x c4 x c6 c7 x c9 c10"), (4, "b1 b2 b3 b4 b5 b6 b7 x x x")]
    frame, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated_passages(frame, benchmark).collect()
    assert sorted((f.doc_id, f.item_id, f.kind) for f in found) == [(i, i, "paraphrase") for i in (1, 2, 3)]


def test_reworded_items_are_found_by_their_meaning(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS", 25)  # the benchmark takes two passes
    r = random.Random(8)
    words = ["".join(r.choices("abcdefghijklmnop", k=r.randint(5, 9))) for _ in range(3000)]
    common = ["of", "the", "and", "to", "in"]
    items = [(i, " ".join(r.choices(words, k=20) + r.choices(common, k=10)) + "? " + " ".join(r.choices(words, k=3))) for i in range(40)]
    docs, want = [(1000 + i, " ".join(r.choices(words + common * 200, k=300))) for i in range(200)], []
    for i, text in items:
        body, answer = text.split("? ")
        changed = body.split()
        for at in r.sample(range(30), 16):  # made up: 14 of 30 words stay, with or without the answer
            changed[at] = r.choice(words)
        docs.append((i, " ".join([*r.choices(words, k=50), *changed, answer if i % 2 else "", *r.choices(words, k=50)])))
        want += [(i, i, "paraphrase")] * (i % 2)
    frame, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = sorted((f.doc_id, f.item_id, f.kind) for f in decontamination.contaminated_passages(frame, benchmark).collect())
    assert set(found) <= set(want) and len(found) >= 0.9 * len(want)
    assert decontamination.without_contaminated(frame, benchmark).count() == len(docs) - len(found)


def test_words_of_an_item_that_lie_far_apart_are_not_compared_in_order(spark, monkeypatch):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(17)) + f". a{i} b{i} c{i}") for i in range(5)]
    apart = " ".join(f"w3x{k} other{k} more{k} else{k}" for k in range(17))  # close in meaning, but 7 of 20 words at most in any stretch
    frame, benchmark = spark.createDataFrame([(1, apart)], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    index = next(decontamination.fit(frame, benchmark))
    compared, compare = [], decontamination.common_in_order
    monkeypatch.setattr(decontamination, "common_in_order", lambda a, b: compared.append(1) or compare(a, b))
    assert not list(decontamination._search(pa.array([apart]), index)) and not compared
    assert [m[1].item_id for m in decontamination._search(pa.array([apart, items[3][1]]), index)] == [3] and compared


def test_tables_without_rows(spark, docs, tmp_path):
    none = docs.where("false")
    tokens = byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    model = language_id.train(none)
    for frame in (near_duplicates.near_duplicate_groups(none), near_duplicates.without_near_duplicates(none), sharding.shard_documents(none, 4),
                  byte_bpe.encode(none, tokens), language_id.label_languages(none, model), language_id.with_known_language(docs, model),
                  decontamination.contaminated_passages(none, spark.createDataFrame([(1, "a b c")], "item_id long, text string"))):
        assert frame.count() == 0
    assert decontamination.without_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == docs.count()
