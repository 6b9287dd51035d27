"""Near-duplicate texts by exact Jaccard similarity of word shingles, found through partition signatures.

The domain of shingle hashes is cut into about as many parts as a set has members. Two similar sets differ in few
members, so they agree on many parts; a signature is all that a set holds in one part. A set that must agree with
any partner on ``t`` parts may leave out its ``t - 1`` most common signatures and still share one, which keeps
passages that many texts quote from bringing those texts together. In small sets one more member can change every
part, so there each member is a signature by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.common import Scratch, mix, saved, shingles, texts

WORDS = 5
#: Links need 100 * intersection >= 75 * union; so neither set is over 4/3 of the other, and they differ in a third of one at most.
PERCENT = 75
#: Members (about, at least, if a set has them) by which a set shows whether it can have a partner at all.
PROBES = 32
#: Sets with fewer members than this are found by single members.
SMALL = 16
#: Signatures are counted in so many turns, each on its own share of them, so that only that share is on disk.
TURNS = 4
#: A bucket's sets are compared with one of them, again and again, while this share of the comparisons finds links.
LEAST_LINKED = 0.02


def _set_key(members: np.ndarray) -> int | None:
    """One 64-bit name for a set of hashes; none for the empty set."""
    return int(mix(np.array([members.sum(dtype=np.uint64) + np.uint64(len(members))], dtype=np.uint64)).view(np.int64)[0]) if len(members) else None


def _probes(members: np.ndarray) -> tuple[np.ndarray, int]:
    """The members to show to other sets, and the bits that are zero in those to look for in other sets.

    The latter lie in a slice of the domain that halves with each doubling of the set. A partner's slice differs by one
    halving at most, so all sets show a slice twice as large, which holds every member that a partner looks for.
    """
    halvings = max(0, (len(members) // PROBES).bit_length() - 1)
    return members[members & np.uint64((1 << max(0, halvings - 1)) - 1) == 0], (1 << halvings) - 1


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t, WORDS) for t in batch["text"]]
        probes = [_probes(s) for s in sets]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "set_key": pd.array([_set_key(s) for s in sets], dtype="Int64"),
            "probes": [shown.view(np.int64) for shown, _ in probes], "zeros": [zeros for _, zeros in probes],
        })


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t, WORDS) for t in batch["text"]]
        yield pd.DataFrame({"set_key": pd.array([_set_key(s) for s in sets], dtype="Int64"), "members": [s.view(np.int64) for s in sets]})


def _signatures(members: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Signatures of a set in its size band and, if a partner may be in the next, in that one; single members if it or
    a partner is small. With each goes the number of most common ones to leave out."""
    size, band, out = len(members), len(members).bit_length(), []
    if 3 * size <= 4 * SMALL:
        out.append((mix(members), -(-PERCENT * size // 100) - 1))
    if size < SMALL:
        return out
    for b in (band, band + 1) if 4 * size // 3 >= 1 << band else (band,):
        parts = members >> np.uint64(64 - b)
        starts = np.flatnonzero(np.diff(parts, prepend=~parts[:1]))
        out.append((mix(np.add.reduceat(members, starts) * np.uint64(2 * b + 1) + np.uint64(b)), len(starts) - size // 3 - 1))
    return out


def _signature_rows(turn: int):
    """Rows of the signatures that belong to one of the ``TURNS``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                keys, bands, names, spare = [], [], [], []
                for key, members in zip(batch["set_key"][at : at + 256], batch["members"][at : at + 256]):
                    for band, (found, most) in enumerate(_signatures(np.asarray(members).view(np.uint64))):
                        found = found[found % np.uint64(TURNS) == turn]
                        keys.append(np.full(len(found), key))
                        bands.append(np.full(len(found), band))
                        names.append(found.view(np.int64))
                        spare.append(np.full(len(found), most))
                yield pd.DataFrame({"set_key": np.concatenate(keys), "band": np.concatenate(bands), "signature": np.concatenate(names), "spare": np.concatenate(spare)})

    return run


def _shared_signatures(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """``set_key, band, signature, spare, sets`` of every signature that more than one set has."""
    found = []
    for turn in range(TURNS):
        names = sets.select("set_key", "members").mapInPandas(_signature_rows(turn), "set_key long, band int, signature long, spare long")
        common = scratch(names.groupBy("signature").agg(F.count("*").alias("sets")).where("sets > 1"), "common")
        found.append(scratch(names.join(common, "signature"), f"shared-{turn}"))
    scratch.drop(sets.sparkSession, "common")
    return reduce(DataFrame.unionByName, found)


def _with_partners(sets: DataFrame) -> DataFrame:
    """Keys of the sets that can have a partner, by how many of their probes lie in another set too.

    A partner holds three quarters of a set. Where all members are probes, that many must be met. Otherwise they are some
    30 or more randomly placed ones, and the least number lies 6.5 standard deviations lower; that a set with a partner
    misses it has a probability below one in a hundred million.
    """
    shown = sets.select("set_key", "zeros", F.explode("probes").alias("probe"))
    met = shown.groupBy("probe").agg(F.count("*").alias("sets")).where("sets > 1").select("probe")
    counts = shown.where("probe & zeros = 0").join(met, "probe").groupBy("set_key").agg(F.count("*").alias("met"))
    n = F.size(F.filter("probes", lambda p: p.bitwiseAND(F.col("zeros")) == 0))
    share = PERCENT / 100
    least = share * n - F.when(F.col("zeros") == 0, 0.0).otherwise(6.5 * F.sqrt(share * (1 - share) * n))
    return sets.select("set_key", least.alias("least")).join(counts, "set_key").where("met >= least").select("set_key")


def _viable(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """The sets that share enough members with others, with their ``size`` and that number of ``met`` members.

    What a set has in common with a partner is at most that, and it is three quarters of the set at least.
    """
    met = []
    for turn in range(TURNS):
        rows = sets.select("set_key", F.explode(F.filter("members", lambda m: m.bitwiseAND(TURNS - 1) == turn)).alias("member"))
        common = rows.groupBy("member").agg(F.count("*").alias("sets")).where("sets > 1").select("member")
        met.append(scratch(rows.join(common, "member").groupBy("set_key").agg(F.count("*").alias("met")), f"met-{turn}"))
    counts = reduce(DataFrame.unionByName, met).groupBy("set_key").agg(F.sum("met").alias("met"))
    viable = scratch(sets.withColumn("size", F.size("members")).join(counts, "set_key").where(100 * F.col("met") >= PERCENT * F.col("size")), "viable")
    scratch.drop(sets.sparkSession, "members", *(f"met-{turn}" for turn in range(TURNS)))
    return viable


def _fitting(buckets: DataFrame) -> DataFrame:
    """``buckets`` without the sets for which even the smallest one of their bucket is too large a partner.

    A pair shares ``PERCENT`` of ``PERCENT + 100`` of both sizes together at least, and each set at most what it ``met``.
    """
    smallest = buckets.groupBy("signature").agg(F.min("size").alias("least_size"), F.count("*").alias("sets")).where("sets > 1").drop("sets")
    return buckets.join(smallest, "signature").where(_enough("met", "size", "least_size"))


def _enough(shared, size: str, other: str):
    return (100 + PERCENT) * (F.col(shared) if isinstance(shared, str) else shared) >= PERCENT * (F.col(size) + F.col(other))


def components(links: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``node, label`` for every node of ``a, b`` links; nodes reachable from each other share a label.

    Each round merges every node into its smallest neighbour and goes on with links between what was merged. Node
    numbers are hashes, so their order is random and few rounds are needed.
    """
    scratch = scratch or Scratch()
    links = scratch(links.where("a != b").distinct(), "links")
    labels = None
    while links.take(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
        if labels is None:
            merged = labels = scratch(smallest, "labels")
        else:
            merged = scratch(smallest, "merged")
            labels = scratch(labels.join(merged.toDF("label", "next"), "label", "left").select("node", F.coalesce("next", "label").alias("label")), "labels")
        left, right = merged.toDF("a", "x"), merged.toDF("b", "y")
        links = scratch(links.join(left, "a").join(right, "b").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a != b").distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("label"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of keys whose sets are similar enough, by their full members."""
    one, other = sets.toDF("a", "x"), sets.toDF("b", "y")
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(one, "a").join(other, "b").withColumn("shared", shared).where(
        100 * F.col("shared") >= PERCENT * (F.size("x") + F.size("y") - F.col("shared"))
    ).select("a", "b")


def _sharing_rare_members(open_sets: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets in two groups that share one of the rarest members of both.

    A set may lack so many of a partner's members that, of its own by rarity, one of the first few must be shared; how
    few depends on both sizes.
    """
    members = open_sets.join(sets, "set_key").select("set_key", "group", "size", "least_size", F.explode("members").alias("member"))
    common = members.groupBy("member").agg(F.count("*").alias("sets")).where("sets > 1")
    by_rarity = Window.partitionBy("set_key").orderBy("sets", "member")
    alone = F.col("size") - F.count("*").over(Window.partitionBy("set_key"))
    placed = members.join(common, "member").withColumn("place", alone + F.row_number().over(by_rarity))
    one = placed.where(_first_few("place", "size", "least_size")).select("member", F.col("set_key").alias("a"), F.col("group").alias("g"), "size", "place")
    other = one.toDF("member", "b", "h", "other_size", "other_place")
    return one.join(other, "member").where(F.col("g") < F.col("h")).where(_first_few("place", "size", "other_size") & _first_few("other_place", "other_size", "size")).select("a", "b")


def _first_few(place: str, size: str, other: str):
    """Whether so many members are left from this place on as a set must share with a partner of the other size."""
    return _enough(F.col(size) - F.col(place) + 1, size, other)


def _grouped(buckets: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """``set_key, group`` of the sets in ``signature, set_key`` buckets, by links between members of a bucket.

    Only groups count, so a bucket within one group is done. In the first rounds a bucket's sets are compared with
    one of them: first with the one that has most in common with other sets, which in a family of copies is nearest to
    the original, then with another each time. When that finds little more, the pairs of a bucket that still lie in two
    groups are compared, if they share a rare member.
    """
    groups = scratch(buckets.select("set_key").distinct().withColumn("group", F.col("set_key")), "groups")
    own = F.col("size") - F.col("met")
    turn, in_full = 0, False
    while True:
        placed = buckets.join(groups, "set_key")
        mixed = placed.groupBy("signature").agg(
            F.min("group").alias("least"), F.max("group").alias("most"), F.min_by(F.struct("set_key", "group"), F.struct(own if turn == 0 else F.lit(0), F.xxhash64("set_key", F.lit(turn)))).alias("hub")
        ).where("least != most").select("signature", "hub")
        open_sets = placed.join(mixed, "signature")
        if not in_full:
            pairs = open_sets.where("group != hub.group").select(F.col("hub.set_key").alias("a"), F.col("set_key").alias("b"))
        else:
            pairs = _sharing_rare_members(open_sets.groupBy("set_key", "group", "size").agg(F.min("least_size").alias("least_size")), sets)
        pairs = scratch(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
        if not pairs.take(1):
            break
        names = groups.toDF("set_key", "group")
        similar = scratch(_linked(pairs, sets), "similar")
        links = similar.join(names.toDF("a", "g"), "a").join(names.toDF("b", "h"), "b").select(F.col("g").alias("a"), F.col("h").alias("b"))
        merged = components(links, scratch).toDF("group", "new_group")
        groups = scratch(groups.join(merged, "group", "left").select("set_key", F.coalesce("new_group", "group").alias("group")), "groups")
        if in_full:
            break
        turn, in_full = turn + 1, similar.count() < LEAST_LINKED * pairs.count()
    return groups


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per document; the last is the smallest id reachable over links.

    Every link that is used was checked on whole sets; a pair can go unseen with a probability below 1e-8 (see
    ``_with_partners``). Texts with equal sets are handled as one. A text under five words is one shingle; a null, empty
    or blank one has none, links with nothing and is its own component. Repeated rows are returned each.
    """
    docs, scratch, spark = texts(documents), Scratch(), documents.sparkSession
    shingled = scratch(docs.mapInPandas(_summaries, "doc_id long, n_shingles long, set_key long, probes array<long>, zeros long"), "shingled")
    rows = saved(shingled.select("doc_id", "n_shingles", "set_key"), "documents")
    named = shingled.where("set_key is not null")
    firsts = scratch(named.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "sets")
    candidates = scratch(_with_partners(named.select("set_key", "probes", "zeros").dropDuplicates(["set_key"])).join(firsts, "set_key"), "candidates")
    scratch.drop(spark, "shingled")
    chosen = docs.join(candidates.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    sets = scratch(chosen.mapInPandas(_members, "set_key long, members array<long>").dropDuplicates(["set_key"]).join(candidates.select("set_key"), "set_key"), "members")
    sets = _viable(sets, scratch)
    by_frequency = Window.partitionBy("set_key", "band").orderBy(F.desc("sets"), "signature")
    kept = _shared_signatures(sets, scratch).withColumn("place", F.row_number().over(by_frequency)).where(F.col("place") > F.col("spare"))
    buckets = scratch(kept.join(sets.select("set_key", "size", "met"), "set_key").select("signature", "set_key", "size", "met"), "common-buckets")
    scratch.drop(spark, *(f"shared-{turn}" for turn in range(TURNS)))
    groups = _grouped(scratch(_fitting(buckets), "buckets"), sets.select("set_key", "members"), scratch)
    placed = firsts.join(groups, "set_key", "left").select("set_key", "first_id", F.coalesce("group", "set_key").alias("group"))
    smallest = placed.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = saved(placed.join(smallest, "group").select("set_key", "component_id"), "components")
    scratch.drop(spark, *list(scratch.paths))
    return rows.join(found, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, with only the smallest id of each group of near-duplicates.

    Of rows that repeat an id one stays; rows without an id have no place in a group and all stay.
    """
    kept = similar_documents(documents).where("doc_id = component_id").select("doc_id").distinct()
    named = documents.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*documents.columns).unionByName(documents.where("doc_id is null"))
