"""Fill-in-the-middle examples against a plain computation of the same cuts."""

import hashlib

import regex
from pyspark.sql import functions as F

from reelhouse.llm.fill_in_middle import CODE_POINT, fill_in_middle, restored, unit_ends


def plain_example(key, text):
    text, digest = text or "", hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_the_plain_computation(spark):
    # Texts made up for this test: empty, marked, of several scripts, with combining signs, very long.
    texts = [None, "", "a", "ab", "one <M> marker", "line\nbreak\r\n\x00tab\t", "é é 日本語 👩‍👩‍👧 𝒳", "long words " * 300_000]
    rows = [(i * len(texts) + j, t, "x") for i in range(8) for j, t in enumerate(texts) if len(t or "") < 99 or i < 2]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    want = {key: (text, plain_example(key, text)) for key, text, _ in rows}
    assert len(found) == len(rows)
    for r in found:
        text, example = want[r.doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == example and r.restored == (text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).isEmpty()


def test_pieces_give_the_same_units():
    text = "some words of a\nlonger text, 日本 and so on " * 20
    for unit in (CODE_POINT, r"\s*\S+\s*?(?=\s\S|\s*\Z)|\s+"):
        units = regex.compile(f"({unit})*")
        whole = list(unit_ends(units, text))
        assert whole[-1] == len(text) and all(list(unit_ends(units, text, piece)) == whole for piece in (7, 64, 1000))
