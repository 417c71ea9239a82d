"""Components of similar sets from lists of candidates, without comparing all members of a list.

A list holds sets that have something in common; thousands of near copies may share one, most of
them too different from each other to be linked. Each list therefore picks a hub, and its members
are compared with that hub. For two members that this leaves apart, the hub says where their
overlap must come from: the part within the hub is no larger than either member's overlap with it,
and the rest are elements that both have and the hub lacks. Members meet again only under such
elements, or, where the part within the hub may suffice, under their sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.tables import stored


def needed(a: Column, b: Column, percent: int) -> Column:
    """The elements that sets of sizes ``a`` and ``b`` must share for a similarity of ``percent``."""
    return F.ceil(percent * (a + b) / F.lit(100 + percent) - 1e-9)


def components(links: DataFrame) -> DataFrame:
    """The connected component of every node with a link: columns node and root, its smallest node.

    ``links`` has columns a and b. Each round ties a node's larger neighbours and then its smaller
    ones to the smallest, which halves distances; it ends when only stars are left."""
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    mark = lambda e: e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    before = mark(edges)
    while before[0]:
        ways = edges.union(edges.select("b", "a"))
        low = ways.groupBy("a").agg(F.min("b").alias("_low")).withColumn("_low", F.least("a", "_low"))
        large = ways.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("_low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("_low"))
        small = large.join(low, "a").where("b <> _low").select(F.col("b").alias("a"), F.col("_low").alias("b"))
        edges = stored(small.union(low.select("a", "_low")).distinct(), "components")
        now = mark(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def shared_elements(sets: DataFrame, percent: int) -> DataFrame:
    """Sets (node, elements) without the elements that no other set has, as these are never in
    common. Returns node, size (of the whole set), elements and odd (how far the set is from what
    others have: elements that only two sets have count half); sets that have too few elements left
    to be similar to any other are dropped."""
    holders = sets.select("node", F.explode("elements").alias("_x")).groupBy("_x").agg(F.count("*").alias("_n"), F.min("node").alias("_a"), F.max("node").alias("_b")).where("_n <= 2")
    by_node = holders.select("_x", "_n", F.explode(F.array_distinct(F.array("_a", "_b"))).alias("node")).groupBy("node")
    own = by_node.agg(F.collect_list(F.when(F.col("_n") == 1, F.col("_x"))).alias("_own"), F.sum(1 / F.col("_n")).alias("odd"))  # at most the set itself
    left = sets.join(own, "node", "left").select("node", F.size("elements").alias("size"), F.array_except("elements", F.coalesce("_own", F.array().cast("array<bigint>"))).alias("elements"), F.coalesce("odd", F.lit(0.0)).alias("odd"))
    return left.where(100 * F.size("elements") >= percent * F.col("size"))


def against_hubs(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each list's members with its hub, the least odd of them.

    Returns one row for each hub and member: hub, node, size, both (shared elements), linked, keys
    (under which the member can still meet partners that share this hub) and more (elements that
    such a partner may share outside the hub)."""
    hubs = lists.join(sets.select("node", "odd"), "node").groupBy("key").agg(F.min(F.struct("odd", "node")).alias("_hub"))
    pairs = lists.join(hubs, "key").select(F.col("_hub.node").alias("hub"), "node").where("hub <> node").distinct()
    other = sets.select(F.col("node").alias("hub"), F.col("size").alias("_size"), F.col("elements").alias("_elements"))
    joined = pairs.join(sets, "node").join(other, "hub")
    outside = F.array_except("elements", "_elements")
    met = joined.select("hub", "node", "size", "_size", F.size("elements").alias("_shared"), F.sort_array(outside).alias("_outside"))
    met = met.withColumn("both", F.col("_shared") - F.size("_outside")).withColumn("linked", F.col("both") >= needed(F.col("size"), F.col("_size"), percent))
    # Any partner shares this many elements outside the hub, so it also has one of the first few.
    least = F.ceil(percent * F.col("size") / 100 - 1e-9)
    first = F.size("_outside") - F.greatest(least - F.col("both"), F.lit(1)) + 1
    elements = F.when(first > 0, F.slice("_outside", 1, F.greatest(first, F.lit(1)).cast("int"))).otherwise(F.array().cast("array<bigint>"))
    return met.select("hub", "node", "size", "both", "linked", elements.alias("keys"), F.size("_outside").alias("more"))


def size_class(size: Column) -> Column:
    """Classes of sizes that differ by half a percent; up to 200 elements each size has its own."""
    return F.floor(F.log(size.cast("double")) * 200)


def apart(met: DataFrame, percent: int) -> DataFrame:
    """Lists of the members that can still be similar though their hub links only one of them or none:
    hub, key, node, size, both and more."""
    columns = ["hub", "node", "size", "both"]
    by_element = met.select(*columns, "more", F.explode("keys").alias("key"))
    # Pairs whose overlap may lie within the hub: an unlinked member looks for partners smaller than it.
    least = F.ceil(percent * F.col("size") / 100 - 1e-9)
    close = met.where(F.col("both") >= least)
    largest = F.floor(F.col("both") * (100 + percent) / F.lit(percent) + 1e-9) - F.col("size")
    wanted = F.sequence(size_class(least), size_class(F.greatest(largest, least)))
    of_size = close.select(*columns, size_class(F.col("size")).alias("_class")).union(close.where("not linked").select(*columns, F.explode(wanted).alias("_class")))
    by_size = of_size.distinct().select(*columns, F.lit(0).alias("more"), F.xxhash64(F.lit("size"), "_class").alias("key"))
    return by_element.unionByName(by_size)


def with_roots(rows: DataFrame, found: DataFrame) -> DataFrame:
    return rows.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))


def open_lists(lists: DataFrame, found: DataFrame) -> DataFrame:
    """Those lists whose members lie in several components, with each member's root."""
    rooted = with_roots(lists, found)
    several = rooted.groupBy("hub", "key").agg(F.min("root").alias("_a"), F.max("root").alias("_b")).where("_a <> _b")
    return rooted.join(several.select("hub", "key"), ["hub", "key"])


def linked_components(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, root) of the sets that are linked by a similarity of ``percent`` or more.

    ``lists`` (key, node) must bring any two such sets together under one key at least; ``sets`` is
    what ``shared_elements`` returns. Sets without a link may be missing from the result."""
    met = stored(against_hubs(lists, sets, percent), "similar_sets")
    links = met.where("linked").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    found = components(links)
    left = stored(open_lists(apart(met, percent), found), "similar_sets_open")
    if left.isEmpty():
        return found
    again = against_hubs(left.select(F.xxhash64("hub", "key").alias("key"), "node"), sets, percent)
    again = stored(again.where("linked").select(F.col("hub").alias("a"), F.col("node").alias("b")), "similar_sets_links")
    rooted = lambda links, found: found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links)
    if not again.isEmpty():
        found = components(rooted(again, found))

    left = stored(open_lists(left.drop("root"), found), "similar_sets_left")
    one, two = (left.select("hub", "key", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "root", "size", "both", "more")]) for side in "ab")
    enough = F.least("both_a", "both_b") + F.least("more_a", "more_b") >= needed(F.col("size_a"), F.col("size_b"), percent)
    pairs = one.join(two, ["hub", "key"]).where("root_a <> root_b and node_a < node_b").where(enough).select("node_a", "node_b").distinct()
    side = lambda n: sets.select(F.col("node").alias(f"node_{n}"), F.col("size").alias(f"_size_{n}"), F.col("elements").alias(f"_elements_{n}"))
    both = F.size(F.array_intersect("_elements_a", "_elements_b"))
    compared = pairs.join(side("a"), "node_a").join(side("b"), "node_b").where(both >= needed(F.col("_size_a"), F.col("_size_b"), percent))
    compared = stored(compared.select("node_a", "node_b"), "similar_sets_links")
    return found if compared.isEmpty() else components(rooted(compared, found))


def set_classes(rows: DataFrame, *more: str) -> DataFrame:
    """One row for each different set among ``rows`` (doc_id, key, n_shingles, node and the columns
    ``more``, which depend on the set alone): node, first (its smallest document) and ``more``.
    Empty sets are left out."""
    first = F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "key")).alias("first")
    return rows.where("n_shingles > 0").groupBy("node").agg(first, *[F.first(c).alias(c) for c in more])


def grouped_documents(rows: DataFrame, classes: DataFrame, found: DataFrame) -> DataFrame:
    """Documents (doc_id, key, n_shingles, node) with the smallest document of their component.

    ``classes`` is from ``set_classes`` and ``found`` has the components of its nodes. Returns doc_id,
    key, n_shingles, component_id and first_key, the id and key of that smallest document. Documents
    with an empty set stand alone; a null doc_id is the smallest only where no other is there."""
    named = with_roots(classes.select("node", "first"), found)
    smallest = named.groupBy("root").agg(F.min("first").alias("first"))
    named = named.select("node", "root").join(smallest, "root").select("node", "first")
    joined = rows.where("n_shingles > 0").join(named, "node")
    alone = rows.where("n_shingles = 0").withColumn("first", F.struct(F.isnull("doc_id").alias("none"), "doc_id", "key"))
    return joined.unionByName(alone).select("doc_id", "key", "n_shingles", F.col("first.doc_id").alias("component_id"), F.col("first.key").alias("first_key"))
