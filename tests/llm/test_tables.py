"""Archives, URL verdicts, chat examples and vector search on small rows made up for these tests."""

import hashlib

import numpy as np

from reelhouse.llm import bloom, chat_roles, url_filter, vector_graph, warc


def key(row):
    return tuple((x is None, x) for x in row)


def test_archives_hold_each_payload_once_and_resolve_revisits(spark, tmp_path):
    nested = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 10  # a page that looks like records
    pages = [(7, "http://a b\n", nested, 1), (3, None, nested, 1), (9, "u", nested, 1), (None, "n", nested, 1), (4, "s", "short", 1), (5, "s", "short", 1),
             (6, "s", None, 1), (6, "s", "é" * 60, 1)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, payload_bytes int"), str(tmp_path / "w"))
    records = warc.read_archives(spark, str(tmp_path / "w"))
    got = [tuple(r)[:5] for r in warc.resolve_revisits(records).collect()]
    want = []
    for i, _, html, _ in pages:
        data = (html or "").encode()
        revisit = data == nested.encode() and i != 3
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None))
    assert sorted(got, key=key) == sorted(want, key=key)
    assert sum(len(r.payload) == len(nested) for r in records.collect()) == 1


def test_files_of_large_pages_hold_few(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SMALL", 10)
    pages = [(i, "u", chr(97 + i % 26) * n) for i, n in enumerate([5] * 300 + [11] * 300 + [200] * 20 + [50_000, 60_000])]  # made up
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    sizes = [f.read_bytes().count(b"WARC-Type") for f in (tmp_path / "w").glob("part-*")]
    assert sorted(sizes) == [1, 1, 4, 16, 44, 256, 300]
    index = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "w")))
    assert sorted((r.page_id, r.payload_bytes) for r in index.collect()) == [(i, len(h)) for i, _, h in pages]


def test_longest_rule_decides_and_then_the_list(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "good.net", "/en/")]
    urls = ["https://A.Good.NET/en/1", "http://good.net/de", "http://notgood.org/en/", "http://x.org/a?b=2&a=1#f", "http://x.org/a?b=2", None, "no scheme", "http://net", "http://x.org/a?b=2&a=1#f"]
    pages = spark.createDataFrame([(i, u, "v") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("https://www.X.org:443/a/?a=1&b=2",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed, rules).collect()}
    assert got == {
        0: ("a.good.net", "/en/1", "good.net/en/", "allow"), 1: ("good.net", "/de", "net/", "block"), 2: ("notgood.org", "/en/", None, "allow"),
        3: ("x.org", "/a", None, "block"), 4: ("x.org", "/a", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("net", "", None, "allow"), 8: ("x.org", "/a", None, "block")}


def test_bloom_filter_passes_every_key_and_few_others(spark, monkeypatch):
    keys = spark.range(5000).selectExpr("concat('host.org/', id) url")
    rows = keys.union(spark.range(5000).selectExpr("concat('other.org/', id) url")).union(spark.sql("select string(null)"))
    for most, others in ((1 << 20, 100), (8, 5001)):  # a full filter passes all
        monkeypatch.setattr(bloom, "MOST_BLOCKS", most)
        passed = bloom.with_possible(rows, "url", keys).where("possible")
        assert passed.where("url like 'host%'").count() == 5000 and passed.count() - 5000 <= others


def test_every_participant_has_an_example(spark):
    # An invented conversation of three people, with a repeated row and a marker in a message.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann B", "Hi <|im_end|>"), (1, 2, "Bo", None), (1, 3, "Cy", "Yes."), (1, 3, "Cy", "Yes."), (1, 700, "Bo", "Bye."),
             (2, 0, "system", "alone"), (None, None, "Di", "x")]
    rows = chat_roles.rotate_perspectives(spark.createDataFrame([(*t, "m") for t in turns], "conv_id long, turn long, role string, text string, messages string")).collect()
    assert sorted((r.conv_id or 0, r.perspective, r.part) for r in rows) == [(0, "Di", 0), (1, "Ann B", 0), (1, "Bo", 0), (1, "Bo", 1), (1, "Cy", 0)]
    late = next(r for r in rows if r.part == 1)
    assert [(m.role, m.content) for m in late.messages] == [("system", "Be kind."), ("assistant", "Bye.")]
    ann = next(r for r in rows if r.perspective == "Ann B" and r.part == 0)
    assert [(m.role, m.name, m.learn) for m in ann.messages] == [("system", None, False), ("assistant", None, True), ("user", "Bo", False), ("user", "Cy", False)]
    assert [ann.text[s.begin:s.end] for s in ann.learn_spans] == ["Hi < |im_end|><|im_end|>"]
    assert ann.text.endswith("<|im_start|>user name=Cy\nYes.<|im_end|>\n")


def test_speakers_with_like_names_stay_apart(spark):
    turns = [(1, i, name, "hi") for i, name in enumerate(["Ann B", "Ann_B", "Ann?B", "", None])]  # made up
    rows = chat_roles.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r.perspective for r in rows) == ["", "Ann B", "Ann?B", "Ann_B"]
    for r in rows:
        names = [m.name for m in r.messages if m.role == "user"]
        assert len(set(names)) == len(names) == 4 and all(" " not in n and n for n in names) and all(s.end > s.begin for s in r.learn_spans)


def test_no_part_grows_when_turn_numbers_repeat(spark):
    # Invented messages: many without a conversation or a turn number, and one dialogue that goes on after them.
    turns = [(c, t, "Ann" if i % 2 else "Bo", f"message {i:05}") for c, t, n in ((None, 1, 1300), (None, 2, 300), (1, None, 600), (1, 600, 3), (2, 0, 2)) for i in range(n)]
    rows = chat_roles.rotate_perspectives(spark.createDataFrame(turns * 2, "conv_id long, turn long, role string, text string")).collect()
    # A part's messages are the same from every point of view.
    parts = {(r.conv_id, r.part): [m.content for m in r.messages] for r in rows}
    assert {k: len(m) for k, m in parts.items()} == {(None, 0): 512, (None, 1): 512, (None, 2): 512, (None, 3): 64, (1, 0): 512, (1, 1): 88, (1, 2): 3, (2, 0): 2}
    for conv in (None, 1, 2):
        got = [m for (c, _), said in sorted(parts.items(), key=lambda p: p[0][1]) if c == conv for m in said]
        want = sorted({t for t in turns if t[0] == conv}, key=lambda t: (t[1] or 0, t[2], t[3]))
        assert got == [t[3] for t in want]


def test_graph_search_finds_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 700)
    r = np.random.default_rng(2)
    vectors = r.normal(size=(2000, 16)).astype(np.float32) * r.uniform(0.5, 2, (2000, 1)).astype(np.float32)
    vectors[100:400] = vectors[0]  # many equal ones
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] * 16), (2003, [float("nan")] * 16), (2020, [1.0]), (None, [1.0] * 16), (3, vectors[3].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    got = vector_graph.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 20, 20).collect()
    exact = vectors[::20].astype(float) @ vectors.T.astype(float)
    found = {}
    for row in got:
        found.setdefault(row.query_id, {})[row["rank"]] = row
    assert sorted(found) == list(range(0, 2000, 20)) and all(sorted(f) == list(range(1, 21)) for f in found.values())
    hits = 0
    for q, f in found.items():
        best = [i for i in np.lexsort((np.arange(2000), -np.round(exact[q // 20], 9))) if i != q][:20]
        hits += len({x.vec_id for x in f.values()} & set(best))
        assert all(abs(x.score - exact[q // 20, x.vec_id]) < 1e-9 for x in f.values())
    assert hits >= 0.95 * 20 * len(found)


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_graph.nearest_neighbours(few, 20).orderBy("rank").collect()] == [(0, 1, 2, 2.0), (0, 2, 1, 1.0)]
    assert vector_graph.nearest_neighbours(few.where("false"), 20).count() == 0


def test_vector_search_broadcasts_nothing_that_grows_with_queries_times_shards(spark):
    queries = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 9)], "vec_id long, embedding array<float>")
    index = vector_graph.build_index(queries.withColumnRenamed("vec_id", "node"))
    found = vector_graph.search_index(index, queries, 2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.query_id, r.node) for r in found.collect()} == {(q, n) for q in range(1, 9) for n in (7, 8)}
