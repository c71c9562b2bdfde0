import random
from collections import Counter

import numpy as np

from dossier.llm import spelling


def near(a, b):
    """One letter put in, left out or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts, times=5):
    forms, out = {}, set()
    reach = {w: [x for x in counts if near(w, x)] for w in counts}
    for w, others in reach.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= times * counts[w]:
            forms[w] = best
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, counts[w], len(reach[w]), counts.get(forms.get(w))))
    return out


def made_up_words(seed=3):
    """Made-up words: random ones, misspelt ones, anagrams and a very long pair."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdé÷Àt", k=draw.randint(6, 9))) for _ in range(400)]
    for w in words[:200]:
        i = draw.randrange(len(w))
        words += [w[:i] + w[i + 1 :], w[:i] + draw.choice("abcdé") + w[i:], w[:i] + "e" + w[i + 1 :]]
    words += ["".join(draw.sample("streaming", 9)) for _ in range(300)] + ["ab" * 40_000, "ab" * 40_000 + "a"]
    return {w: draw.choice([5, 5, 6, 30, 31, 200, 5000]) for w in words if len(w) >= 6}


def test_groups_equal_comparing_all_words(spark, monkeypatch):
    counts = made_up_words()
    words = spark.createDataFrame(list(counts.items()), "word STRING, n LONG")
    monkeypatch.setattr(spelling, "PART", 64)  # many parts, and anagrams that fill several
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == expected(counts)


def test_counted_words(spark):
    texts = ["Letters letters LETTERS", "letters, letters!", None, "", "naÏve naÏve " * 3, "short " * 9, "letter1letters"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text STRING, n INT, word STRING")
    found = {r["word"]: r["n"] for r in spelling.count_words(docs, letters=5).collect()}
    assert found == {"letters": 6, "short": 9, "naÏve": 6}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word STRING, n LONG")).count() == 0


def test_tree_reaches_every_near_point():
    words = [w.encode("latin-1") for w in made_up_words(5) if len(w) < 20]
    points = spelling.vectors(words)
    gaps = np.abs(points[:, None] - points).sum(axis=2)
    for tight in (True, False):
        tree = spelling.Tree(points, 8, tight)
        home = tree.home(points)
        met = Counter((int(i), box) for box, own in tree.within_reach(points) for i in own)
        assert max(met.values()) == 1
        assert all((int(i), int(home[j])) in met for i, j in zip(*np.nonzero(gaps <= spelling.REACH), strict=True))
