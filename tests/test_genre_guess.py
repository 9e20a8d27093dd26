"""The naive Bayes genre guess equals a brute-force computation on invented titles."""

import math
import re


from reelhouse.plans.genre_guess import predict, train

# Titles and genres invented for this test.
LABELLED = [("Night of the Blue Moon", "Horror"), ("Blue Night", "Horror"), ("Sunny Day Out", "Comedy"),
            ("Day of Laughs", "Comedy"), ("Moon Day", "Drama"), ("The Quiet Sea", "Drama"),
            ("Sea of Night", "Horror")]
UNLABELLED = ["Blue Day", "Night Sea", "Unknown Words Only", "", "day DAY night"]


def words(t):
    return [w for w in re.split(r"[^\w]+", t.lower()) if w and not w.startswith("_")]


def brute(labelled, titles):
    genres = sorted({g for _, g in labelled})
    vocab = {w for t, _ in labelled for w in words(t)}
    counts = {g: {} for g in genres}
    for t, g in labelled:
        for w in words(t):
            counts[g][w] = counts[g].get(w, 0) + 1
    n = len(labelled)
    out = {}
    for t in titles:
        best = None
        for g in genres:
            n_g = sum(1 for _, x in labelled if x == g)
            total = sum(counts[g].values())
            score = math.log(n_g / n) + sum(math.log((counts[g].get(w, 0) + 1) / (total + len(vocab)))
                                            for w in words(t))
            if best is None or (score, g) > best:
                best = (score, g)
        out[t] = best
    return out


def test_predictions_match_brute_force(spark):
    labelled = spark.createDataFrame(LABELLED, "title string, genre string")
    word_genre, model = train(labelled)
    got = {r.title: (r.score, r.genre) for r in
           predict(spark.createDataFrame([(t,) for t in UNLABELLED], "title string"), word_genre, model).collect()}
    want = brute(LABELLED, UNLABELLED)
    assert got.keys() == want.keys()
    for t in want:
        assert got[t][1] == want[t][1]
        assert abs(got[t][0] - want[t][0]) < 1e-9
