"""Groups of similar documents against brute force, and how the work on them grows."""

from __future__ import annotations

import random
import re

import pytest

from cellscope.llm import jaccard_join, near_duplicates, similar_sets

DOCS = "doc_id long, text string, key string, node long, elements string"


def shingle_set(text: str | None, size: int) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(texts: list[str | None], size: int, percent: int) -> dict[int, int]:
    """Each text's smallest reachable position, by comparing all pairs."""
    sets = [shingle_set(t, size) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and sets[i] & sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return dict(enumerate(group))


def copies(pick: random.Random, n_words: int, n: int, changes: int, kinds: int = 3000) -> list[str]:
    """Made-up texts: copies of one text, each with some words replaced or left out."""
    own, out = [f"w{pick.randrange(kinds)}" for _ in range(n_words)], []
    for _ in range(n):
        copy = list(own)
        for _ in range(pick.randrange(changes + 1)):
            at = pick.randrange(len(copy))
            copy[at : at + 1] = [f"X{pick.randrange(40)}"] if pick.random() < 0.7 else []
        out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    # 40 kinds of words: shingles that very many sets share; 1,500 words: several cells.
    made = [t for n, kinds in ((3, 9), (12, 99), (66, 40), (130, 3000), (140, 40), (500, 3000), (1500, 60)) for t in copies(pick, n, 30, 1 + n // 25, kinds)]
    return [*made, "", None, " \n", "a b", "A  b", "a b c", "a b c a b c"]


@pytest.mark.parametrize("percent", [90, 75])
def test_jaccard_groups_equal_brute_force(spark, texts, percent):
    rows = [(i, t, "own", 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, *rows[:3], (None, None, None, None, None), (None, texts[0], None, None, None)], DOCS)
    found = jaccard_join.jaccard_groups(docs.repartition(7), percent).collect()
    assert len(found) == len(texts) + 5
    want = groups(texts, 3, percent)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == want
    assert {r.component_id for r in found if r.doc_id is None} == {None, want[0]}
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id is not None} == {i: len(shingle_set(t, 3)) for i, t in enumerate(texts)}


def test_no_documents_give_no_groups(spark):
    assert jaccard_join.jaccard_groups(spark.createDataFrame([], DOCS)).count() == 0
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_loose_copies_cost_in_proportion(spark, monkeypatch):
    """Copies that mostly are too different to be linked: twice as many give about twice the rows."""
    made = {}
    for n in (300, 600):
        texts = copies(random.Random(1), 90, n, 3)
        made[n] = 0

        def counted(df, job, keep=similar_sets.stored, n=n):
            out = keep(df, job)
            made[n] += out.count()
            return out

        with monkeypatch.context() as m:
            m.setattr(similar_sets, "stored", counted)
            found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 80)
            assert {r.doc_id: r.component_id for r in found.collect()} == groups(texts, 5, 80)
    assert made[600] < 2.6 * made[300]
