"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_groups(texts):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(table) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    partners = {w: [x for x in counts if near(w, x)] for w in counts}
    forms = {}
    for word, others in partners.items():
        if others and counts[best := min(others, key=lambda x: (-counts[x], x))] >= 5 * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return sorted((w, forms.get(w), root(w), n, len(partners[w]), counts.get(forms.get(w))) for w, n in counts.items())


def found_groups(spark, texts):
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)]
    return sorted(map(tuple, spelling.spelling_groups(spark.createDataFrame(rows, "doc_id long, text string, word string, n long")).collect()))


@pytest.mark.parametrize("letters", ["ab", "abcé"])
def test_index_finds_all_near_words(letters):
    rng = random.Random(5)
    words = sorted({"".join(rng.choice(letters) for _ in range(rng.randint(6, 9))) for _ in range(200)})
    found = set()
    for turn in (1, -1):
        index = spelling.WordIndex([w[::turn] for w in words])
        found |= {(words[a], index.words[b][::turn]) for a, b in zip(*index.near([w[::turn] for w in words]))}
    assert found == {(a, b) for a in words for b in words if near(a, b)}


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    # Chains of variants, ties, long words, letters beyond ASCII and other case.
    texts = [" ".join(["payment"] * 700 + ["paymnt"] * 130 + ["Payments"] * 130 + ["paymnts"] * 6 + ["ÉTUDES études"] * 9, ),
             "straße-strasse " * 7, "z" * 5000 + " " + "z" * 4999, None, "", "short words only"] + [("z" * 5000 + " ") * 6 + ("z" * 4999 + " ") * 5]
    texts += [" ".join("".join(rng.choice("abc") for _ in range(6)) for _ in range(3000))]
    assert found_groups(spark, texts) == plain_groups(texts)


def test_large_groups_are_divided(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", 20)
    rng = random.Random(9)
    texts = [" ".join("pre" + "".join(rng.choice("abc") for _ in range(4)) for _ in range(1500))]
    assert found_groups(spark, texts) == plain_groups(texts)


def test_words_without_partners(spark):
    texts = ["separate words altogether " * 6]
    assert found_groups(spark, texts) == plain_groups(texts)


def test_no_words(spark):
    assert found_groups(spark, [None, "", "a b c"]) == []
    assert spelling.spelling_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
