"""The best languages of words equal those of the plain recursion, in short texts and long."""

import numpy as np

from reelhouse.llm.language_id import LONG, best_path


def plain_path(scores, penalty):
    value, came = scores[0].astype(float), []
    for word in scores[1:]:
        step = value[:, None] - penalty * (1 - np.eye(len(value)))
        came.append(step.argmax(axis=0))
        value = step.max(axis=0) + word
    path = [int(value.argmax())]
    for before in reversed(came):
        path.append(int(before[path[-1]]))
    return path[::-1]


def test_paths_equal_the_plain_recursion():
    r = np.random.default_rng(5)
    for k in (1, 2, 5):
        lengths = [1, 40, LONG + 1, 700, 3 * LONG + 77, 2]
        scores = [np.repeat(r.normal(size=(n // 30 + 1, k)), 30, axis=0)[:n] + r.normal(size=(n, k)) - 9 for n in lengths]
        scores = [s.astype(np.float32) for s in scores]
        rows = np.repeat(np.arange(0, 2 * len(lengths), 2), lengths)  # rows without words lie between
        got = best_path(np.concatenate(scores), rows, 4.0)
        assert got.tolist() == [language for s in scores for language in plain_path(s, 4.0)]
    assert best_path(np.zeros((0, 3), np.float32), np.zeros(0, np.int64)).tolist() == []
