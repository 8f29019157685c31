"""Spelling variants against all pairs of words."""

from collections import Counter

import numpy as np

from alertlake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def plain_groups(words, letters=5, least=3):
    n = {w: c for w, c in Counter(w for w in words if w is not None and len(w) >= letters).items() if c >= least}
    out = {}
    for w, c in n.items():
        near = sorted((-n[v], v) for v in n if one_edit(w, v))
        form = near[0][1] if near and -near[0][0] >= 2 * c else None
        out[w] = (form, c, len(near), n.get(form))
    rows = []
    for w, (form, c, n_near, form_n) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        rows.append((w, form, root, c, n_near, form_n))
    return sorted(rows)


def invented_words(rng, alphabet, count):
    """Dense made-up words, so that most have several near ones, in very uneven numbers."""
    words = ["".join(rng.choice(list(alphabet), rng.integers(3, 9))) for _ in range(count)]
    return [w for w in words for _ in range(int(rng.pareto(0.8)) + 1)]


def rows_of(df):
    return sorted(tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect())


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = invented_words(rng, "abé", 900) + ["aaaaa"] * 5 + ["aaaaaa"] * 11 + ["aaaaaaa"] * 30 + ["þ" * 300] * 3 + ["þ" * 299] * 7 + [None, ""]
    table = spark.createDataFrame([(w, "x") for w in words], "word string, form string")
    expected = plain_groups(words)
    assert sum(r[1] is not None and r[1] != r[2] for r in expected) > 5  # chains of forms
    assert rows_of(spelling.variant_groups(table)) == expected


def test_small_indexes_and_common_halves(spark):
    """Words dealt over many indexes, with halves that need several of them."""
    rng = np.random.default_rng(6)
    words = sorted({"".join(rng.choice(list("abc"), rng.integers(5, 8))) for _ in range(500)} | {"abab" + x for x in "abcdefghijklmnop"})
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    got = [tuple(r) for r in spelling.near_words(table, index_chars=60).collect()]
    assert sorted(got) == sorted((a, b, len(b)) for a in words for b in words if one_edit(a, b))


def test_words_of_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Größe, ÄRGER x2y"), (2, None), (3, "12 ! ")], "doc_id long, text string")
    assert sorted(tuple(r) for r in spelling.words_of(docs).collect()) == [(1, "größe"), (1, "x"), (1, "y"), (1, "Ärger")]


def test_no_words(spark):
    assert spelling.variant_groups(spark.createDataFrame([], "word string")).count() == 0
