"""Spelling variants against comparing all pairs of words."""

import random
from collections import Counter

from flowsight.llm.spelling_variants import spelling_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] or len(a) == len(b) and a[same + 1:] == b[same + 1:])


def expected(words):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) if v else None for w, v in near.items()}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted(map(str, ((w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n)))


def test_equals_all_pairs(spark):
    """Random invented words, their variants, and chains of ever more frequent forms."""
    rng = random.Random(3)
    words = [None, "", "short", "ééééééé", "ééééééé", "éééééééé", "éééééééé", "a" * 5000, "a" * 5000, "a" * 5001, "a" * 5001]
    for i in range(250):
        word = "".join(rng.choice(("en", "be", "zu", "ä", "s", "sch")) for _ in range(rng.randint(4, 6)))
        for _ in range(rng.randint(1, 5)):
            at, letter = rng.randrange(len(word) + 1), rng.choice("abensß")
            words += [rng.choice((word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:], word[:at] + word[at + 1:]))] * rng.randint(1, 3)
        words += [word] * rng.choice((1, 2, 30))
    chain = "abcdefgh"
    for i, n in enumerate((2, 20, 200, 2000)):
        words += [chain + "x" * i] * n
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = sorted(str(tuple(r)) for r in spelling_variants(frame).collect())
    assert got == expected(words)
    assert spelling_variants(frame.limit(0)).count() == 0
