"""Corpus operators on small tables built here, against brute force and with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellscope.llm import likelihood, mixing, near_duplicates, nearest, packing, personal_data, quality, similar_sets, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, score double"


def words(seed: int, n: int, kinds: int = 400) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(kinds)}" for _ in range(n))


def table(spark, texts, sources=("a", "b", None)):
    """Documents with columns whose names the operators use themselves, and with repeated rows."""
    rows = [(i, t, "en", sources[i % len(sources)], 0, "own", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:2], (None, None, None, None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, [words(i, 30 + 17 * i % 400) for i in range(40)] + ["", "  \n", "one", words(1, 6000)]).cache()


def test_mix_takes_each_sources_target(docs):
    rows = mixing.words_taken(docs, block_words=64).collect()
    assert len(rows) == docs.count()
    size = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        size.setdefault(r.source, [0, 0, r.target, r.source_size])
        size[r.source][0] += r.taken
        size[r.source][1] += r["size"]
    assert all(abs(taken - target) <= 1 and total == known for taken, total, target, known in size.values())
    assert sum(t for _, _, t, _ in size.values()) == pytest.approx(sum(n for _, n, _, _ in size.values()))
    again = mixing.words_taken(docs.repartition(5), block_words=64).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_targets_above_the_limit_are_shared_out(spark):
    sources = spark.createDataFrame([(0, 10), (1, 1000), (2, 1000), (3, 0)], "rank long, source_size long")
    found = {r["rank"]: r.target for r in mixing.with_targets(sources, (5, 2, 1), 3).collect()}
    assert found == pytest.approx({0: 30.0, 1: 1980 * 2 / 3, 2: 1980 / 3, 3: 0.0})


def test_mixed_documents_hold_the_words_taken(docs):
    taken = mixing.words_taken(docs).agg(F.sum("taken")).first()[0]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == pytest.approx(taken, abs=4)


def test_packed_sequences_hold_every_id_once(docs):
    from tokenizers import Tokenizer

    rows = packing.pack(docs, packing.tokenizer_path()).toPandas()
    encode = Tokenizer.from_file(packing.tokenizer_path()).encode
    got = {}
    for (doc, start), part in rows.groupby(["doc_id", "start"], dropna=False):
        got.setdefault(doc, {})[start] = np.frombuffer(part.ids.iloc[0], "<u4")
    for r in docs.where("doc_id is not null").collect():
        ids = np.concatenate([got[r.doc_id][s] for s in sorted(got[r.doc_id])])
        assert ids.tolist() == [*encode(r.text, add_special_tokens=False).ids, 2]
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum().tolist()[:-1]]
        total = part.length.sum()
        assert total <= 4096 and total & (total - 1) == 0


def test_cached_tokenizer_equals_the_tokenizer():
    import pyarrow as pa

    cached = packing.CachedTokenizer(packing.tokenizer_path(), max_words=5)
    # Made up: marks, contractions, other scripts and a special token's string.
    texts = ["It's Don'T!! a.b,c #1 x2y", None, "", "É é ß, “q”. İ", "a <|endoftext|> b", "3.14-a_b 'S 's　z", "日本語、テスト. ok"]
    for _ in range(2):
        ids, ends = cached.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [cached.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_hilbert_neighbours_touch():
    side = np.arange(16)
    points = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    order = np.argsort(at := packing.hilbert(points, 4))
    assert sorted(at) == list(range(16**3))
    assert (np.abs(np.diff(points[order], axis=0)).sum(1) == 1).all()


def test_near_duplicates_equal_brute_force(spark):
    pick, texts = random.Random(3), []
    for base in range(12):
        own = words(100 + base, 40 + 20 * base, 5000).split()
        texts.append(" ".join(own))
        for _ in range(8):  # copies with a few words changed
            copy = list(own)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = f"x{pick.randrange(999)}"
            texts.append(" ".join(copy).upper())
    texts += ["", None, "a b", "A  b", "a b c"]
    docs = table(spark, texts)
    sets = [near(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: found[i] for i in range(len(texts))} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("text <> ''").collect()) == sorted({g for g, s in zip(group, sets) if s})


def test_pipeline_drops_copies_of_similarity_080(spark):
    text = [f"w{i}" for i in range(54)]
    docs = table(spark, [words(1, 50), words(2, 50), " ".join(text), " ".join([*text[:27], "other", *text[28:]])])  # 45 of 55 shingles in common
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.where("text is not null").collect()) == [0, 1, 2]


def near(text: str | None) -> set:
    w = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (5, 5)], "a long, b long")
    found = {r.node: r.root for r in similar_sets.components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 90, 90: 90}


def test_nearest_vectors_equal_brute_force(spark):
    random_ = np.random.default_rng(0)
    rows = [(i, [float(x) for x in random_.normal(size=40) * (1 + i % 3)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 40), (None, [1.0] * 40), (303, rows[7][1]), (304, [])]
    vectors = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = {r.vec_id: r.vector for r in vectors.collect() if r.vec_id is not None}
    assert set(whole) == {*range(300), 303, 304}
    found = nearest.top_matches(vectors, vectors.where("vec_id % 20 = 0"), 5, rows_per_block=70, queries_per_block=4).collect()
    for q in range(0, 300, 20):
        want = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == want
    assert nearest.top_matches(vectors.limit(0), vectors.limit(0)).count() == 0
    pairs = nearest.block_pairs(vectors, vectors.where("vec_id % 20 = 0"), 70, 4, 2)  # 5 blocks of vectors, 4 of queries
    assert pairs.rdd.getNumPartitions() == 10 and pairs.count() == 20


# Made up: personal data, look-alikes that fail their checks, and secrets after an assignment.
PERSONAL = [
    "mail a.b@c.example.org, or x@y@z.org. 10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8",
    "4111 1111 1111 1111 and 4111111111111112, call +1 (555) 010-9999 or +12",
    "é 😀 +49 30 1234567 é a_b@c.de_f@g.hi",
    None,
    "",
    "1" * 30_000 + "a" * 30_000 + "." * 30_000,
]


def test_personal_data_formats_equal_plain_search(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, value):
        number = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(x) <= 255 for x in value.split("."))
        if kind == "card":
            twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
            return 14 <= len(number) <= 19 and sum(x - 9 * (x > 9) for x in twice) % 10 == 0
        return kind == "email" or 10 <= len(number) <= 15

    found = {r.doc_id: r.base for r in personal_data.find_personal_data(table(spark, PERSONAL)).collect()}
    for i, text in enumerate(PERSONAL[:5]):
        want = sorted((m.start(), m.end(), k) for k, (kind, p) in enumerate(plain.items()) for m in re.finditer(p, text or "") if holds(kind, m[0]))
        assert [tuple(s) for s in found[i]] == want
    assert found[5] == []


def test_contexts_of_known_secrets_reveal_others(spark):
    secret = lambda i: hashlib.md5(str(i).encode()).hexdigest()
    texts = [f"some words password={secret(i)} and note: word{i}" for i in range(40)] + ["the password=hunter2 note: nothing"]
    docs = table(spark, texts)
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert clean[40] == "the password=[SECRET] note: nothing"
    assert clean[3] == "some words password=[SECRET] and note: word3"


def test_words_around_known_data_reveal_others(spark):
    # Made up: mail addresses in running text, and a member number in the same place.
    texts = [f"Zu item{i}: please write to user{i}@mail.example.org before noon" for i in range(40)] + ["Just write to member-4471 today, not in 2024.", "write to 4111 1111 1111 1112"]
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(table(spark, texts)).collect()}
    assert clean[40] == "Just write to [SECRET] today, not in 2024."
    assert clean[41] == "write to 4111 1111 1111 1112"  # no card: its check digit is wrong
    assert clean[3] == "Zu item3: please write to [EMAIL] before noon"


def test_added_personal_data_equals_brute_force(spark):
    # Made up: mail addresses, keys and numbers among a few words, one to a text.
    pick, texts, values = random.Random(5), [], []
    for i in range(600):
        near = [pick.choice(["call", "ask", "see", "use", "mail"]) for _ in range(6)]
        kind = pick.choices(["mail", "key", "number"], [4, 4, 0.3] if near[2] == "mail" else [1, 1, 4])[0]
        n = pick.randrange(200)
        values.append({"mail": f"u{n}@mail.example.org", "key": hashlib.md5(str(n).encode()).hexdigest(), "number": f"nr-{n + 1000}"}[kind])
        texts.append(" ".join([*near[:3], values[-1], *near[3:]]))
    edges = {}
    for text, value in zip(texts, values):
        before, after = (side.split() for side in text.split(value))
        for n in (1, 2, 3):
            edges[" ".join(before[-n:]) + " _", value] = edges["_ " + " ".join(after[:n]), value] = float(not value.startswith("nr-"))
    score = dict(edges)
    for _ in range(3):
        of = {}
        for (context, _), s in score.items():
            of.setdefault(context, []).append(s)
        trusted = {c: sum(s) / len(s) for c, s in of.items() if len(s) >= 5 and sum(s) / len(s) >= 0.9}
        best = {}
        for context, value in edges:
            best[value] = max(best.get(value, 0), trusted.get(context, 0))
        score = {(c, v): max(s, best[v]) for (c, v), s in edges.items()}
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(table(spark, texts)).where("doc_id is not null").collect()}
    kinds = set()
    for i, (text, value) in enumerate(zip(texts, values)):
        before, after = (side.split() for side in text.split(value))
        holds = any(" ".join(before[-n:]) + " _" in trusted or "_ " + " ".join(after[:n]) in trusted for n in (1, 2, 3))
        kinds.add((value[:3] == "nr-", "@" in value, holds))
        assert found[i] == [(text.index(value), text.index(value) + len(value))] * ("@" in value or holds), text
    assert {(False, False, True), (False, False, False), (True, False, True), (True, False, False)} <= kinds


def test_toxicity_is_learnt_from_parts_of_words(spark):
    texts = [words(i, 60) + (f" vequ{chr(97 + i % 20)}{chr(97 + i % 7)} " + words(i + 999, 9) if i % 4 == 0 else "") for i in range(400)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(0, 1), (None, 1), (1, None)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels)).where("doc_id >= 300").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored]) >= 0.95
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == docs.count()


def test_quality_rules_keep_good_documents(spark):
    texts = [words(i, 80, 9000) if i % 5 else " ".join(f"{w}###" for w in words(i, 80, 9000).split()) for i in range(3000)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(2900)], "doc_id long, quality int")
    judged = quality.judge_quality(docs, labels, risk=0.02).where("doc_id >= 2900").collect()
    assert all(r.kept == (r.doc_id % 5 > 0) for r in judged)
    few = quality.judge_quality(docs, labels.where("doc_id < 100"))  # too few labels for any guarantee
    assert few.where("doc_id is not null and not kept").count() == 0


def test_each_language_has_its_own_cutoffs(spark):
    marked = lambda i: " ".join(f"{w}###" for w in words(i, 80, 9000).split())
    docs = table(spark, [words(i, 80, 9000) if i % 5 and i < 3000 else marked(i) for i in range(3003)])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 2000, "de").when(F.col("doc_id") >= 3000, "pl"))  # and some without
    labels = spark.createDataFrame([(i, int(i % 5 > 0 or i >= 3000)) for i in range(3003)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs, labels, risk=0.04).collect()}
    assert all(kept[i] == (i % 5 > 0 or i >= 3000) for i in range(3003))


def test_binomial_test_is_exact():
    assert quality.at_most(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality.at_most(10, 10, 0.1) == pytest.approx(1)


def test_training_covers_every_word(spark, monkeypatch):
    rows = likelihood.bucketed(table(spark, [words(i, 50 + i) for i in range(20)])).toArrow().to_batches()
    seen = []
    monkeypatch.setattr(likelihood, "step", lambda weights, squares, window, target, rate: seen.append(len(target)))

    class Local:  # runs the training function here, where its steps can be counted
        sparkSession = spark

        def mapInArrow(self, learn, schema):
            return spark.createDataFrame([tuple(r.values()) for b in learn(iter(rows)) for r in b.slice(0, 5).to_pylist()], schema)

    likelihood.fit(Local(), np.ones(likelihood.BUCKETS, int))
    assert sum(seen) == sum(len(w) // 2 for b in rows for w in b.column("words").to_pylist())


def test_a_rare_word_is_likelier_in_its_usual_context(spark):
    bucket = {r.doc_id: int.from_bytes(r.words, "little") for r in likelihood.bucketed(table(spark, [f"rare{i}" for i in range(400)])).where("doc_id is not null").collect()}
    one, two = next((i, j) for i in bucket for j in range(i) if bucket[i] != bucket[j] and (bucket[i] - bucket[j]) % likelihood.CLASSES == 0)
    usual = [f"red blue rare{one} green grey", f"salt oil rare{two} rice bread"]
    texts = [f"{words(i, 60)} {usual[i % 2]} {words(i + 999, 60)}" for i in range(1000)]
    rows = likelihood.bucketed(table(spark, [*texts, *usual]).coalesce(2))
    counts = likelihood.word_counts(rows)
    weights, vectors = likelihood.model(likelihood.fit(rows, counts))
    logs = likelihood.branch_logs(counts)
    last = np.stack([np.frombuffer(r.words, "<u2") for r in rows.where("doc_id >= 1000").orderBy("doc_id").collect()]).astype(int)
    window = likelihood.windows(last.ravel(), np.array([0, 5, 10]))[[2, 7]]
    fits = likelihood.log_probabilities(weights, vectors, logs, window, last[:, 2])
    swapped = likelihood.log_probabilities(weights, vectors, logs, window, last[::-1, 2])
    assert np.ptp(last[:, 2] % likelihood.CLASSES) == 0  # only the window tells the two apart
    assert (fits > swapped + 0.5).all()


def test_probabilities_of_all_words_sum_to_one():
    pick = np.random.default_rng(0)
    counts = np.bincount(pick.integers(0, likelihood.BUCKETS, 3000), minlength=likelihood.BUCKETS)
    counts[: likelihood.CLASSES] += 1  # every class occurs
    logs = likelihood.branch_logs(counts)
    vectors = pick.normal(size=(*logs.shape, likelihood.NARROW)).astype(np.float32)
    found = np.flatnonzero(counts)
    window = np.tile(pick.integers(0, likelihood.CONTEXTS, len(likelihood.OFFSETS)), (len(found), 1))
    found_logs = likelihood.log_probabilities(likelihood.parts(likelihood.starting_weights()), vectors, logs, window, found)
    assert np.exp(found_logs).sum() == pytest.approx(1, abs=1e-4)


def test_a_word_scores_the_same_alone_and_among_others():
    pick = np.random.default_rng(0)
    found = pick.integers(0, likelihood.BUCKETS, 3 * likelihood.BLOCK + 1)
    logs = likelihood.branch_logs(np.ones(likelihood.BUCKETS, int))
    vectors = pick.normal(size=(*logs.shape, likelihood.NARROW)).astype(np.float32)
    window = pick.integers(0, likelihood.CONTEXTS, (len(found), len(likelihood.OFFSETS)))
    score = lambda at: likelihood.log_probabilities(likelihood.parts(likelihood.starting_weights()), vectors, logs, window[at], found[at])
    together = score(slice(None))
    assert together[::100] == pytest.approx(np.concatenate([score([i]) for i in range(0, len(found), 100)]), abs=1e-4)


def test_predictable_documents_score_higher(spark):
    docs = table(spark, [words(i, 300, 5000) for i in range(60)] + ["again and again " * 100] * 20)
    rows = {r.doc_id: r for r in likelihood.pseudo_likelihood(docs).collect()}
    assert rows[None].log_likelihood == 0 and rows[None].mean_log_likelihood is None
    assert min(rows[i].mean_log_likelihood for i in range(60, 80)) > max(rows[i].mean_log_likelihood for i in range(60))


@pytest.mark.parametrize("run", [
    mixing.words_taken, mixing.mixed_documents, near_duplicates.near_duplicates, near_duplicates.without_near_duplicates,
    personal_data.find_personal_data, personal_data.without_personal_data, likelihood.pseudo_likelihood,
    lambda d: packing.pack(d, packing.tokenizer_path()),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], DOCS)).count() == 0
