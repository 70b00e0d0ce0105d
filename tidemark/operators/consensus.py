"""Choose one school name per merged row: vote, greedy clusters or graph clusters.

A merged row carries at most one name per source. Its names become an ordered array of
candidate structs; everything except the pairwise similarity (an Arrow UDF) is written
with native higher-order array functions, so no shuffle is involved and rows are
resolved independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import text
from tidemark.functions.similarity import name_graph

CAND_KEY = "__cands"


def candidates(order: Sequence[str], ranks: dict[str, int], name_col: str = "{}_school_name",
               key_fn=None, unknown_rank: int = 999) -> Column:
    """Non-null names in source ``order`` as structs (pos, source, rank, name, key, abbrev).

    ``pos`` is the position among the present names, 0-based.
    """
    key_fn = key_fn or text.basic_key
    raw = F.array(*[F.struct(F.lit(src).alias("source"),
                             F.lit(ranks.get(src, unknown_rank)).alias("rank"),
                             F.col(name_col.format(src.lower())).alias("name"))
                    for src in order])
    present = F.filter(raw, lambda x: x["name"].isNotNull())
    return F.transform(present, lambda x, i: F.struct(
        i.alias("pos"), x["source"].alias("source"), x["rank"].alias("rank"), x["name"].alias("name"),
        F.coalesce(key_fn(x["name"]), F.lit("")).alias("key"),
        text.is_abbreviation(x["name"]).alias("abbrev")))


def with_candidates(df: DataFrame, order, ranks, key_fn=None) -> DataFrame:
    return df.withColumn(CAND_KEY, candidates(order, ranks, key_fn=key_fn))


def _labelled(cands: Column, labels: Column) -> Column:
    return F.transform(cands, lambda x, i: F.struct(
        x["pos"].alias("pos"), x["source"].alias("source"), x["rank"].alias("rank"),
        x["name"].alias("name"), x["key"].alias("key"), x["abbrev"].alias("abbrev"),
        F.element_at(labels, i + 1).alias("lab")))


def _members(lc: Column, lab: Column) -> Column:
    return F.filter(lc, lambda y: y["lab"] == lab)


def graph_winner(cands: Column, labels: Column) -> Column:
    """Winner among connected clusters.

    Cluster: most members, then most distinct sources, best rank, longest name, lowest
    label. Within it: the name whose key most members share, then best rank, then not an
    abbreviation, then length (capped at 60), then earliest position.
    """
    lc = _labelled(cands, labels)
    cluster_scores = F.transform(lc, lambda x: F.struct(
        F.size(_members(lc, x["lab"])).alias("size"),
        F.size(F.array_distinct(F.transform(_members(lc, x["lab"]), lambda y: y["source"]))).alias("sources"),
        (-F.array_min(F.transform(_members(lc, x["lab"]), lambda y: y["rank"]))).alias("neg_rank"),
        F.array_max(F.transform(_members(lc, x["lab"]), lambda y: F.length(y["name"]))).alias("max_len"),
        (-x["lab"]).alias("neg_lab")))
    best_lab = -F.array_max(cluster_scores)["neg_lab"]
    members = _members(lc, best_lab)
    picks = F.transform(members, lambda x: F.struct(
        F.size(F.filter(members, lambda y: y["key"] == x["key"])).alias("support"),
        (-x["rank"]).alias("neg_rank"),
        (-x["abbrev"].cast("int")).alias("neg_abbrev"),
        F.least(F.length(x["name"]), F.lit(60)).alias("len60"),
        (-x["pos"]).alias("neg_pos"),
        x["name"].alias("name")))
    return F.array_max(picks)["name"]


def greedy_winner(cands: Column, labels: Column) -> Column:
    """Winner among greedy clusters: most members, best rank, longest name, first opened;
    the answer is that cluster's best-ranked name (earliest on equal rank)."""
    lc = _labelled(cands, labels)
    cluster_scores = F.transform(lc, lambda x: F.struct(
        F.size(_members(lc, x["lab"])).alias("size"),
        (-F.array_min(F.transform(_members(lc, x["lab"]), lambda y: y["rank"]))).alias("neg_rank"),
        F.array_max(F.transform(_members(lc, x["lab"]), lambda y: F.length(y["name"]))).alias("max_len"),
        (-x["lab"]).alias("neg_lab")))
    best_lab = -F.array_max(cluster_scores)["neg_lab"]
    members = _members(lc, best_lab)
    return F.array_min(F.transform(members, lambda x: F.struct(
        x["rank"].alias("rank"), x["pos"].alias("pos"), x["name"].alias("name"))))["name"]


def _distinct_nonempty_keys(cands: Column) -> Column:
    return F.array_distinct(F.filter(F.transform(cands, lambda x: x["key"]), lambda k: k != ""))


def best_ranked(cands: Column) -> Column:
    return F.array_min(F.transform(cands, lambda x: F.struct(
        x["rank"].alias("rank"), x["pos"].alias("pos"), x["name"].alias("name"))))["name"]


def needs_graph(cands: Column) -> Column:
    """False when the shortcuts settle the row: no names, one text, or one non-empty key."""
    distinct_names = F.size(F.array_distinct(F.transform(cands, lambda x: x["name"])))
    return (F.size(cands) > 0) & (distinct_names > 1) & (F.size(_distinct_nonempty_keys(cands)) != 1)


def resolve_graph(df: DataFrame) -> DataFrame:
    """``best_school_name`` by graph consensus over the candidate column."""
    c = F.col(CAND_KEY)
    graph = name_graph(F.when(needs_graph(c), F.transform(c, lambda x: x["key"])))
    distinct_names = F.size(F.array_distinct(F.transform(c, lambda x: x["name"])))
    best = (F.when(F.size(c) == 0, F.lit(None).cast("string"))
            .when(distinct_names == 1, F.element_at(c, 1)["name"])
            .when(F.size(_distinct_nonempty_keys(c)) == 1, best_ranked(c))
            .otherwise(graph_winner(c, F.col("__graph.connected"))))
    return df.withColumn("__graph", graph).withColumn("best_school_name", best).drop("__graph")


def resolve_greedy(df: DataFrame) -> DataFrame:
    """``best_school_name`` by greedy clusters; null when every key is empty."""
    c = F.col(CAND_KEY)
    first_key = F.element_at(c, 1)["key"]
    all_empty = F.size(_distinct_nonempty_keys(c)) == 0
    one_cluster = F.forall(c, lambda x: x["key"] == first_key) & (first_key != "")
    trivial = (F.size(c) <= 1) | all_empty | one_cluster
    graph = name_graph(F.when(~trivial, F.transform(c, lambda x: x["key"])))
    best = (F.when((F.size(c) == 0) | all_empty, F.lit(None).cast("string"))
            .when(trivial, best_ranked(c))
            .otherwise(greedy_winner(c, F.col("__graph.greedy"))))
    return df.withColumn("__graph", graph).withColumn("best_school_name", best).drop("__graph")


def resolve_vote(df: DataFrame, order: Sequence[str], name_col: str = "{}_school_name") -> DataFrame:
    """``best_school_name`` by majority over exact texts.

    Ties go to the highest length - 1000 * dots - 200 * dashes, then to the name that
    appears first in ``order``.
    """
    names = F.filter(F.array(*[F.col(name_col.format(s.lower())) for s in order]), lambda x: x.isNotNull())
    scored = F.transform(names, lambda x, i: F.struct(
        F.size(F.filter(names, lambda y: y == x)).alias("votes"),
        (F.length(x) - 1000 * (F.length(x) - F.length(F.replace(x, F.lit("."), F.lit(""))))
         - 200 * (F.length(x) - F.length(F.replace(x, F.lit("-"), F.lit(""))))).alias("shape"),
        (-i).alias("neg_pos"), x.alias("name")))
    return df.withColumn("best_school_name", F.array_max(scored)["name"])
