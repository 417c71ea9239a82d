"""Personal data in texts: known formats, and more found by bootstrapping from their contexts.

Addresses, card and phone numbers have formats of their own, and are certain. They, and long strings
of mixed letters and digits, are the seeds. The one to three words before a seed, those after it, and
what stands before an assigned value (``password=``, ``token = "``) are lexical patterns. Other values
in the same places are words with a digit, and whatever is assigned. Patterns and values form a graph:
a pattern is as good as the values it holds, a value as good as its best pattern. After a few rounds,
patterns that hold hardly anything but identifiers show which values are identifiers. A mixed string
counts for its patterns, but is reported, like any other value, only where one of them is trusted: an
article number or a checksum among ordinary words is none.
Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.tables import read, row_key, stored

# Formats by kind. Possessive repeats and the condition on the character before a match keep the
# search linear on long runs; they find the same matches as the plain expressions.
LOCAL = "A-Za-z0-9._%+-"
FORMATS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+"
VALUE = r"[=:]\x20?[\"']?[^\s\"',;<>=:]{4,}+"
WORD = r"(?<![^\s\"'(),;<>=:\[\]])(?=[^\s\"'(),;<>=:\[\]0-9]*+[0-9])[^\s\"'(),;<>=:\[\]]{3,}[\p{L}\p{N}]"
KINDS = [*FORMATS, "secret"]
NEAR = 3  # words on either side of a value that make a context

# What a text must hold for a search to be worth it; most texts hold none of these.
HINTS = {FORMATS["email"]: "@", FORMATS["phone"]: r"\+[0-9]", FORMATS["ip"]: r"[0-9]\.[0-9]", FORMATS["card"]: r"[0-9][\x20-]?[0-9]", SECRET: "[0-9]", VALUE: "[=:]", WORD: "[0-9]"}


def matches(pattern: str) -> Column:
    """All matches of a pattern in ``text``, left to right: start, end (code points), value, and the
    text between this match and the ones before and after it."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.split("text", pattern, -1)
    none = F.expr("cast(array() as array<struct<start:int, end:int, value:string, before:string, after:string>>)")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), pair["gap"].alias("before"), pair["after"].alias("after"))
        return F.struct(F.concat(state["spans"], F.array(span)).alias("spans"), end.alias("at"))

    gaps = F.zip_with(F.slice(between, 1, F.size(found)), F.slice(between, 2, F.size(found)), lambda g, a: F.struct(g.alias("gap"), a.alias("after")))
    pairs = F.zip_with(gaps, found, lambda g, v: F.struct(g["gap"].alias("gap"), g["after"].alias("after"), v.alias("value")))
    spans = F.aggregate(pairs, F.struct(none.alias("spans"), F.lit(0).alias("at")), add, lambda s: s["spans"])
    return F.when(F.regexp_like("text", F.lit(HINTS[pattern])), spans).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    places = F.transform(F.split(F.reverse(number), ""), lambda d, i: (F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)) * (1 + i % 2)).cast("int"))
    return F.aggregate(places, F.lit(0), lambda n, d: n + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def holds(kind: str, value: Column) -> Column:
    """Whether a match of a format is one in earnest."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits(value)).between(14, 19) & passes_luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def contexts(s: Column) -> Column:
    """The last one to ``NEAR`` words before a match, and the first ones after it."""
    words = lambda text: F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    before, after = words(F.right(s["before"], F.lit(100))), words(F.left(s["after"], F.lit(100)))
    sides = [F.when(F.size(before) >= n, F.concat(F.array_join(F.slice(before, -n, n), " "), F.lit(" _"))) for n in range(1, NEAR + 1)]
    sides += [F.when(F.size(after) >= n, F.concat(F.lit("_ "), F.array_join(F.slice(after, 1, n), " "))) for n in range(1, NEAR + 1)]
    return F.array_compact(F.array(*sides))


def overlaps(spans: Column | str, s: Column) -> Column:
    return F.exists(spans, lambda o: (o["start"] < s["end"]) & (o["end"] > s["start"]))


def known_spans(docs: DataFrame) -> DataFrame:
    """doc_id, key, the spans of known formats (``base``) and of all ``values``: these, mixed strings
    (``seed`` is 1 for both), assigned values and words with a digit, with the ``contexts`` of each."""
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({f"_all_{k}": matches(p) for k, p in FORMATS.items()} | {"_secret": matches(SECRET), "_assigned": matches(VALUE), "_word": matches(WORD)})
    real = lambda kind: lambda s: holds(kind, s["value"])
    # Numbers with the form of a card or an address that fail its check are none, wherever they stand.
    failed = F.concat(F.filter("_all_ip", lambda s: ~real("ip")(s)), F.filter("_all_card", lambda s: F.length(digits(s["value"])).between(14, 19) & ~real("card")(s)))
    rows = rows.withColumns({f"_{k}": F.filter(f"_all_{k}", real(k)) for k in FORMATS} | {"_failed": failed})
    named = lambda kind: F.transform(f"_{kind}", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(KINDS.index(kind)).alias("kind")))
    value = lambda start, end, near, text, failed=F.lit(False): F.struct(start.alias("start"), end.alias("end"), near.alias("contexts"), F.xxhash64(text).alias("value"), failed.alias("failed"))

    def assigned(s: Column) -> Column:
        sign = F.regexp_extract(s["value"], r"^[=:]\x20?[\"']?", 0)
        word = F.regexp_extract(F.right(s["before"], F.lit(60)), r"([^\s\"',;<>=:]+\x20?)$", 1)
        near = F.when(word != "", F.array(F.concat(F.lower(word), sign))).otherwise(F.expr("cast(array() as array<string>)"))
        return value(s["start"] + F.length(sign), s["end"], near, F.substr(s["value"], F.length(sign) + 1))

    plain = lambda spans: F.transform(spans, lambda s: value(s["start"], s["end"], contexts(s), s["value"], overlaps("_failed", s)))
    taken = [f"_{k}" for k in [*KINDS, "assigned"]]
    free = F.filter("_word", lambda s: ~reduce(or_, [overlaps(t, s) for t in taken]))
    values = F.concat(*[plain(F.col(f"_{k}")) for k in KINDS], F.transform("_assigned", assigned), plain(free))
    base = F.array_sort(F.flatten(F.array(*map(named, FORMATS))))
    rows = rows.select("doc_id", "key", base.alias("base"), "_secret", F.filter(values, lambda s: F.size(s["contexts"]) > 0).alias("values"))
    seed = lambda s: (overlaps("base", s) | overlaps("_secret", s)).cast("int")
    return rows.select("doc_id", "key", "base", F.transform("values", lambda s: s.withField("seed", seed(s))).alias("values"))


def trusted_contexts(values: DataFrame, rounds: int, least: int, trust: float) -> DataFrame:
    """The contexts whose values are identifiers.

    ``values`` has context, value and seed (0 or 1). In each round a context's score is the mean
    over its different values, and a value takes the score of its best trusted context."""
    edges = stored(values.groupBy("context", "value").agg(F.max("seed").cast("double").alias("seed")), "identifier_graph")

    def trusted(scored: DataFrame) -> DataFrame:
        found = scored.groupBy("context").agg(F.avg("score").alias("trust"), F.count("*").alias("n"))
        return found.where((F.col("n") >= least) & (F.col("trust") >= trust))

    contexts = trusted(edges.withColumn("score", F.col("seed")))
    for _ in range(rounds - 1):
        best = edges.join(contexts, "context").groupBy("value").agg(F.max("trust").alias("_trust"))
        scored = edges.join(best, "value", "left").withColumn("score", F.greatest("seed", F.coalesce("_trust", F.lit(0.0))))
        contexts = stored(trusted(scored), "identifier_contexts")
    return contexts.select("context")


def find_personal_data(docs: DataFrame, rounds: int = 3, least: int = 5, trust: float = 0.9) -> DataFrame:
    """All personal data of every document.

    Takes ``doc_id`` and ``text``. Returns doc_id, key (a hash of the row), base and spans: arrays of
    (start, end, kind) in code points, where kind counts along ``KINDS``; ``spans`` has ``base`` and
    what trusted contexts add beside it, the longest where such values overlap. A context needs ``least``
    different values and a score of ``trust``, so a table with fewer of a kind adds none.
    Null and empty texts have no spans, repeated rows have the same, and an empty table gives an empty
    result."""
    rows = stored(known_spans(docs), "personal_data")
    each = rows.where(F.size("values") > 0).select("key", "base", F.explode("values").alias("v"))
    each = each.select("key", "v.*", overlaps("base", F.col("v")).alias("known")).withColumn("context", F.explode("contexts")).drop("contexts")
    trusted = trusted_contexts(each, rounds=rounds, least=least, trust=trust)
    span = F.struct("start", "end", F.lit(KINDS.index("secret")).alias("kind"))
    added = each.where("not known and not failed").join(trusted, "context").groupBy("key").agg(F.collect_set(span).alias("_added"))
    inside = lambda s, o: (o["start"] <= s["start"]) & (o["end"] >= s["end"]) & (o["end"] - o["start"] > s["end"] - s["start"])
    longest = F.filter("_added", lambda s: ~F.exists("_added", lambda o: inside(s, o)))
    spans = F.when(F.col("_added").isNull(), F.col("base")).otherwise(F.concat("base", longest))
    return rows.drop("values").join(added, "key", "left").select("doc_id", "key", "base", spans.alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text, ``kind:start:end`` by start and then kind, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = find_personal_data(read(spark, root, "documents"))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(FORMATS)]
    return found.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind, as in ``[EMAIL]``."""
    found = find_personal_data(docs).where(F.size("spans") > 0).groupBy(F.col("key").alias("_key")).agg(F.first("spans").alias("_spans"))
    rows = docs.withColumn("_key", row_key("doc_id", "text")).join(found, "_key", "left")
    name = lambda s: F.upper(F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1))

    def replace(state: Column, s: Column) -> Column:
        gap = F.substr("text", state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.when(s["start"] >= state["at"], F.concat(F.lit("["), name(s), F.lit("]"))).otherwise("")
        return F.struct(F.concat(state["parts"], F.array(F.concat(gap, mark))).alias("parts"), F.greatest(state["at"], s["end"]).alias("at"))

    start = F.struct(F.expr("cast(array() as array<string>)").alias("parts"), F.lit(0).alias("at"))
    clean = F.aggregate(F.array_sort("_spans"), start, replace, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr("text", s["at"] + 1)))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean)
    return rows.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
