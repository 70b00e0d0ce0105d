"""School directory consolidation: harmonise four sources, merge them on the school code,
choose one name per merged row and pick each address field by source priority.

Sources: S is the fixed-width extract (parsed on the fly from its lines), C and E are CSV
exports and P is a workbook export, all delivered as text columns. Four presets reproduce
four established ways of consolidating them (see :data:`PRESETS`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import text
from tidemark.functions.similarity import is_similar, name_graph, similarity_score
from tidemark.operators import consensus
from tidemark.operators.components import connected_components
from tidemark.operators.harmonize import (ADDRESS_FIELDS, CANONICAL, FIELDS, KEY, canonical_columns,
                                          harmonize, map_headers)
from tidemark.operators.similarity_join import similar_key_pairs
from tidemark.operators.merge import GROUP_LIMIT, ROWS_PER_TASK, expand_merge, key_multiplicity, keyed_rows
from tidemark.plans.extract import extract_lines, single_address_table, split_address_table
from tidemark.session import scratch_path, stage
from tidemark.sources.csv import write_csv
from tidemark.sources.tables import read_table
from tidemark.sources.workbooks import write_workbooks

SOURCE_LABELS = ("S", "C", "E", "P")
MERGE_ORDER = ("S", "E", "C", "P")
RAW_KEY_HEADERS = {"S": "hs_ceeb_code", "C": "CEEB_CD", "E": "ceeb_code", "P": "Ceeb"}


def raw_sources(spark: SparkSession, tables_dir: str, split_address: bool = True) -> dict[str, DataFrame]:
    """The four sources as delivered: S parsed from the extract lines, C, E, P as tables."""
    lines = extract_lines(spark, tables_dir)
    s = split_address_table(lines) if split_address else single_address_table(lines)
    return {"S": s,
            "C": read_table(spark, tables_dir, "schools_src_c"),
            "E": read_table(spark, tables_dir, "schools_src_e"),
            "P": read_table(spark, tables_dir, "schools_src_p")}


def harmonized_from(raw: dict[str, DataFrame], null_tokens: bool = False, pad_keys: bool = False,
                    keep=tuple(CANONICAL)) -> dict[str, DataFrame]:
    """Harmonise delivered sources given as {label: DataFrame}."""
    return {lab: harmonize(df, lab, null_tokens=null_tokens, pad_keys=pad_keys, keep=keep)
            for lab, df in raw.items()}


def harmonized(spark: SparkSession, tables_dir: str, null_tokens: bool = False, pad_keys: bool = False,
               split_address: bool = True, keep=tuple(CANONICAL)) -> dict[str, DataFrame]:
    """The four sources in canonical form, as lazy DataFrames."""
    return harmonized_from(raw_sources(spark, tables_dir, split_address), null_tokens, pad_keys, keep)


def _union(frames) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merged_from(raw: dict[str, DataFrame], order=MERGE_ORDER, fields=FIELDS, null_keys: str = "match",
                null_tokens: bool = False, pad_keys: bool = False, keep=tuple(CANONICAL),
                rows_per_task: int = ROWS_PER_TASK, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Full outer merge of delivered sources in ``order`` on the school code.

    The harmonised rows, with a row id and per-key source counts, are staged once in the
    shared folder; the expansion reads that table only.
    """
    srcs = harmonized_from(raw, null_tokens, pad_keys, keep)
    srcs = {lab: df.withColumn("row_id", F.monotonically_increasing_id()) for lab, df in srcs.items()}
    keyed = keyed_rows([(lab, srcs[lab]) for lab in order], KEY, list(fields), null_keys, row_id="row_id")
    return expand_merge(stage(keyed, "directory_keyed"), list(order), KEY, list(fields), rows_per_task,
                        group_limit)


def merged(spark: SparkSession, tables_dir: str, split_address: bool = True, **kwargs) -> DataFrame:
    return merged_from(raw_sources(spark, tables_dir, split_address), **kwargs)


# ---------------------------------------------------------------- presets

@dataclass(frozen=True)
class Preset:
    """How one consolidation style reads, merges and resolves the sources."""
    name: str
    method: str | Callable[[Column], Column]  # 'vote', 'greedy', 'graph', or the name from the candidate array
    split_address: bool = True
    null_tokens: bool = True
    pad_keys: bool = False
    candidate_order: tuple = MERGE_ORDER
    name_ranks: dict = field(default_factory=lambda: {"S": 1, "E": 2, "C": 3, "P": 4})
    address_order: tuple = MERGE_ORDER
    expanded_keys: bool = False
    display: dict | None = None


PRESETS = {
    "vote": Preset("vote", "vote", split_address=False, null_tokens=True, pad_keys=True,
                   candidate_order=("S", "C", "P", "E")),
    "greedy": Preset("greedy", "greedy"),
    "graph": Preset("graph", "graph", display=text.DISPLAY_EXPANSIONS),
    "graph_expanded": Preset("graph_expanded", "graph", null_tokens=False,
                             name_ranks={"S": 1, "C": 2, "P": 3, "E": 4}, expanded_keys=True,
                             display=text.DISPLAY_EXPANSIONS_EXTENDED),
}


def consolidate_sources(raw: dict[str, DataFrame], preset: Preset,
                        rows_per_task: int = ROWS_PER_TASK, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """The consolidated rows of one preset from delivered sources {label: DataFrame}."""
    if preset.method == "vote":
        m = merged_from(raw, order=preset.candidate_order, fields=["school_name"],
                        null_tokens=preset.null_tokens, pad_keys=True, keep=(KEY, "school_name"),
                        rows_per_task=rows_per_task, group_limit=group_limit)
        out = consensus.resolve_vote(m, preset.candidate_order)
        names = [f"{s.lower()}_school_name" for s in preset.candidate_order]
        return out.select(KEY, *names, "best_school_name")

    m = merged_from(raw, null_tokens=preset.null_tokens, pad_keys=preset.pad_keys, rows_per_task=rows_per_task,
                    group_limit=group_limit)
    key_fn = text.expanded_key if preset.expanded_keys else text.basic_key
    m = consensus.with_candidates(m, preset.candidate_order, preset.name_ranks, key_fn=key_fn)
    if callable(preset.method):
        m = m.withColumn("best_school_name", preset.method(F.col(consensus.CAND_KEY)))
    else:
        m = consensus.resolve_graph(m) if preset.method == "graph" else consensus.resolve_greedy(m)
    names = [f"{s.lower()}_school_name" for s in MERGE_ORDER]
    cols = [F.col(KEY), *[F.col(n) for n in names], F.col("best_school_name")]
    if preset.display is not None:
        cleaned = text.display_name(F.col("best_school_name"), preset.display)
        m = m.withColumn("best_school_name_cleaned", F.when(F.col("best_school_name").isNotNull(), cleaned))
        cols += [F.col("best_school_name_cleaned"),
                 text.changed("best_school_name", "best_school_name_cleaned").alias("school_name_was_cleaned")]
    survivors = [F.coalesce(*[F.col(f"{s.lower()}_{f}") for s in preset.address_order]).alias(f)
                 for f in ADDRESS_FIELDS]
    return m.select(*cols, *survivors)


def consolidate_frame(spark: SparkSession, tables_dir: str, preset: Preset) -> DataFrame:
    """The consolidated rows of one preset over the tables in ``tables_dir``."""
    return consolidate_sources(raw_sources(spark, tables_dir, preset.split_address), preset)


def run_consolidation(spark: SparkSession, tables_dir: str, preset: str, out_dir: str) -> dict[str, str]:
    """Compute a preset once into a parquet table, then write a CSV folder and workbooks.

    The parquet table cuts the lineage (the fuzzy stage runs once) and is what the two
    exports read, so they always agree.
    """
    paths = {"table": f"{out_dir}/table", "csv": f"{out_dir}/csv", "workbooks": f"{out_dir}/workbooks"}
    consolidate_frame(spark, tables_dir, PRESETS[preset]).write.mode("overwrite").parquet(paths["table"])
    table = spark.read.parquet(paths["table"])
    write_csv(table, paths["csv"])
    write_workbooks(table, paths["workbooks"])
    return paths


def _consolidate(spark, tables_dir, preset, out_dir):
    paths = run_consolidation(spark, tables_dir, preset, out_dir or scratch_path(spark, f"consolidate_{preset}"))
    return spark.read.parquet(paths["table"])


def consolidate_vote(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One best name per merged row by majority vote over padded keys."""
    return _consolidate(spark, tables_dir, "vote", out_dir)


def consolidate_greedy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Greedy fuzzy name clusters plus per-field address survivorship."""
    return _consolidate(spark, tables_dir, "greedy", out_dir)


def consolidate_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Connected fuzzy name clusters over basic keys, null tokens read as missing."""
    return _consolidate(spark, tables_dir, "graph", out_dir)


def consolidate_graph_expanded(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Connected fuzzy name clusters over expanded keys, null-like text kept as data."""
    return _consolidate(spark, tables_dir, "graph_expanded", out_dir)


def consolidation_preset_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose chosen names differ between the graph and graph-expanded presets."""
    def names(preset):
        rows = consolidate_frame(spark, tables_dir, PRESETS[preset]).where(F.col(KEY).isNotNull())
        return rows.groupBy(KEY).agg(F.array_sort(F.collect_set("best_school_name")).alias(f"{preset}_names"))
    g, e = names("graph"), names("graph_expanded")
    empty = F.array().cast("array<string>")
    both = g.join(e, KEY, "full")
    return (both.select(KEY, F.coalesce("graph_names", empty).alias("graph_names"),
                        F.coalesce("graph_expanded_names", empty).alias("expanded_names"))
            .where(F.col("graph_names") != F.col("expanded_names")))


# ---------------------------------------------------------------- harmonising reports

def harmonize_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four sources in canonical form, null-like text kept as data."""
    return _union(harmonized(spark, tables_dir).values())


def harmonize_sources_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four sources in canonical form, common null tokens read as missing."""
    return _union(harmonized(spark, tables_dir, null_tokens=True).values())


def header_mapping_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered header with its canonical name; fails on ambiguous mappings."""
    rows = [(lab, h, canon) for lab, df in raw_sources(spark, tables_dir).items()
            for h, canon in map_headers(df.columns)]
    return spark.createDataFrame(rows, "source string, header string, canonical string")


def _raw_keys(spark, tables_dir) -> DataFrame:
    srcs = raw_sources(spark, tables_dir)
    return _union(df.select(F.lit(lab).alias("source"), F.col(RAW_KEY_HEADERS[lab]).alias("raw_key"))
                  for lab, df in srcs.items())


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw code with its cleaned and zero-padded forms."""
    raw = _raw_keys(spark, tables_dir).select("raw_key").distinct()
    return raw.select("raw_key", text.clean_key("raw_key").alias("clean_key"),
                      text.padded_key("raw_key").alias("padded_key"))


def key_damage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: rows, float tails, missing, short and padding-changed codes."""
    k = _raw_keys(spark, tables_dir)
    clean, padded = text.clean_key("raw_key"), text.padded_key("raw_key")
    return k.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(text.strip("raw_key").endswith(".0"), 1)).alias("float_tail"),
        F.count(F.when(clean.isNull(), 1)).alias("null_keys"),
        F.count(F.when(clean.isNotNull() & (F.length(clean) < 6), 1)).alias("short_keys"),
        F.count(F.when(~padded.eqNullSafe(clean), 1)).alias("padding_changes"))


def padded_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded codes reached from two or more different clean codes."""
    k = _raw_keys(spark, tables_dir).select("source", text.clean_key("raw_key").alias("clean_key")) \
        .where(F.col("clean_key").isNotNull())
    return (k.groupBy(text.zfill(F.col("clean_key")).alias("padded_key"))
            .agg(F.array_sort(F.collect_set("clean_key")).alias("clean_keys"),
                 F.array_sort(F.collect_set("source")).alias("sources"))
            .where(F.size("clean_keys") >= 2))


def null_token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and canonical column: values equal to a null token, and nulls."""
    parts = []
    for lab, df in raw_sources(spark, tables_dir).items():
        canon = canonical_columns(df)
        present = [c for h, c in map_headers(df.columns) if c is not None]
        aggs = []
        for c in present:
            aggs += [F.count(F.when(F.col(c).isin(*text.NULL_TOKENS), 1)).alias(f"t_{c}"),
                     F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}")]
        counts = canon.agg(*aggs)
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"t_{c}").alias("token_values"),
                     F.col(f"n_{c}").alias("null_values")) for c in present])).alias("r"))
        parts.append(stacked.select(F.lit(lab).alias("source"), "r.*"))
    return _union(parts).where((F.col("token_values") > 0) | (F.col("null_values") > 0))


def source_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes held by two or more rows of one source."""
    h = harmonize_sources(spark, tables_dir).where(F.col(KEY).isNotNull())
    return (h.groupBy("source", KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("school_name").alias("distinct_names"))
            .where(F.col("rows") >= 2))


def source_coverage_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes counted by which combination of sources holds them."""
    h = harmonize_sources(spark, tables_dir).where(F.col(KEY).isNotNull()).select("source", KEY).distinct()
    flags = h.groupBy(KEY).agg(*[F.max(F.col("source") == lab).alias(f"in_{lab.lower()}") for lab in MERGE_ORDER])
    return flags.groupBy("in_s", "in_e", "in_c", "in_p").agg(F.count(F.lit(1)).alias("keys"))


def school_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic and expanded matching keys and the abbreviation flag per distinct name."""
    names = harmonize_sources(spark, tables_dir).select("school_name").where(F.col("school_name").isNotNull()).distinct()
    return names.select("school_name", text.basic_key("school_name").alias("basic_key"),
                        text.expanded_key("school_name").alias("expanded_key"),
                        text.is_abbreviation("school_name").alias("is_abbreviation"))


def display_name_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display forms of each distinct name under both expansion dictionaries."""
    names = harmonize_sources(spark, tables_dir).select("school_name").where(F.col("school_name").isNotNull()).distinct()
    g = text.display_name("school_name", text.DISPLAY_EXPANSIONS)
    e = text.display_name("school_name", text.DISPLAY_EXPANSIONS_EXTENDED)
    return names.select("school_name", g.alias("graph_display"), e.alias("expanded_display")) \
        .withColumn("graph_changed", text.changed("graph_display", "school_name")) \
        .withColumn("expanded_changed", text.changed("expanded_display", "school_name"))


# ---------------------------------------------------------------- merge reports

def outer_merge_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer merge of the harmonised sources on the exact code, null matching null."""
    return merged(spark, tables_dir)



def merge_fanout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose merge yields more than one row, with per-source multiplicities."""
    srcs = harmonized(spark, tables_dir)
    m = key_multiplicity([(lab, srcs[lab]) for lab in MERGE_ORDER], KEY)
    return m.where(F.col("merged_rows") > 1).select(KEY, "s_rows", "e_rows", "c_rows", "p_rows", "merged_rows")


def merge_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: input rows per source, merged rows, merged keys and null-key rows.

    Merged-row figures come from per-key multiplicities, so the merge itself is not run.
    """
    srcs = harmonized(spark, tables_dir)
    m = key_multiplicity([(lab, srcs[lab]) for lab in MERGE_ORDER], KEY)
    return m.agg(*[F.sum(f"{lab.lower()}_rows").cast("long").alias(f"{lab.lower()}_rows") for lab in MERGE_ORDER],
                 F.coalesce(F.sum("merged_rows"), F.lit(0)).cast("long").alias("merged_rows"),
                 F.count(KEY).alias("merged_keys"),
                 F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("merged_rows"))), F.lit(0)).cast("long")
                 .alias("null_key_rows"))


def merge_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` merged rows in code order, null codes last (a top-k, no full sort)."""
    m = outer_merge_sources(spark, tables_dir)
    return (m.orderBy(F.col(KEY).asc_nulls_last()).limit(rows)
            .select(KEY, "s_school_name", "e_school_name", "c_school_name", "p_school_name"))


def field_survivorship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address field from the first source, in order S, E, C, P, that has it."""
    m = outer_merge_sources(spark, tables_dir)
    return m.select(KEY, *[F.coalesce(*[F.col(f"{s.lower()}_{f}") for s in MERGE_ORDER]).alias(f)
                           for f in ADDRESS_FIELDS])


# ---------------------------------------------------------------- similarity reports

def _merged_candidates(spark, tables_dir, key_fn):
    m = outer_merge_sources(spark, tables_dir)
    ranks = {"S": 1, "E": 2, "C": 3, "P": 4}
    return consensus.with_candidates(m, MERGE_ORDER, ranks, key_fn=key_fn)


def name_similarity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-set score of every distinct pair of non-empty expanded keys met in a merged row.

    Pairs are de-duplicated before scoring, so each pair is scored once however many
    rows hold it.
    """
    m = _merged_candidates(spark, tables_dir, text.expanded_key)
    keys = F.array_sort(F.array_distinct(F.filter(F.transform(F.col(consensus.CAND_KEY), lambda x: x["key"]),
                                                  lambda k: k != "")))
    pairs = (m.select(keys.alias("k")).where(F.size("k") >= 2)
             .select(F.explode(F.flatten(F.transform(F.col("k"), lambda a, i: F.transform(
                 F.slice(F.col("k"), i + 2, F.size("k")), lambda b: F.struct(a.alias("key_a"), b.alias("key_b")))))).alias("p"))
             .select("p.*").distinct())
    return pairs.withColumn("score", similarity_score(F.col("key_a"), F.col("key_b")))


def _graph_rows(spark, tables_dir, key_fn):
    m = _merged_candidates(spark, tables_dir, key_fn).where(F.size(consensus.CAND_KEY) >= 1)
    c = F.col(consensus.CAND_KEY)
    return m.select(KEY, c.alias("c"), name_graph(F.transform(c, lambda x: x["key"])).alias("g"))


def similarity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merged row, the candidate pairs whose expanded keys score at least 90."""
    g = _graph_rows(spark, tables_dir, text.expanded_key)
    e = g.select(KEY, "c", F.explode("g.edges").alias("e"))
    return e.select(KEY, F.element_at("c", F.col("e.i") + 1)["source"].alias("source_a"),
                    F.element_at("c", F.col("e.j") + 1)["source"].alias("source_b"),
                    F.col("e.score").alias("score"))


def name_clusters_greedy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merged row, greedy cluster numbers of its names over basic keys."""
    g = _graph_rows(spark, tables_dir, text.basic_key)
    return g.select(KEY, F.transform("c", lambda x: x["source"]).alias("sources"),
                    F.col("g.greedy").alias("labels"))


def name_clusters_connected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merged row, connected components of its names over expanded keys."""
    g = _graph_rows(spark, tables_dir, text.expanded_key)
    return g.select(KEY, F.transform("c", lambda x: x["source"]).alias("sources"),
                    F.col("g.connected").alias("labels"),
                    F.size(F.array_distinct("g.connected")).alias("cluster_count"))




# ---------------------------------------------------------------- cross-code groups

def cross_code_groups_from(rows: DataFrame) -> DataFrame:
    """Codes linked to other codes by equal zip and country and similar chosen names.

    ``rows``: consolidated rows with hs_ceeb_code, zip, country and best_school_name.
    Within a (zip, country) block, codes sharing an expanded key are linked through the
    smallest of them, and similar keys (exact prefix-filtered similarity join) link their
    smallest codes; connected components of these links form the groups.
    """
    block = ["zip", "country"]
    r = (rows.select(KEY, *block, text.expanded_key("best_school_name").alias("ekey"))
         .where(F.col(KEY).isNotNull() & F.col("zip").isNotNull() & F.col("country").isNotNull()
                & F.col("ekey").isNotNull() & (F.col("ekey") != ""))
         .distinct())
    reps = r.groupBy(*block, "ekey").agg(F.min(KEY).alias("rep"))
    same_key = (r.join(reps, [*block, "ekey"]).select(F.col(KEY).alias("src"), F.col("rep").alias("dst")))
    pairs = similar_key_pairs(reps.select(*block, "ekey"), block, "ekey", is_similar)
    ra = reps.select(*block, F.col("ekey").alias("key_a"), F.col("rep").alias("src"))
    rb = reps.select(*block, F.col("ekey").alias("key_b"), F.col("rep").alias("dst"))
    similar = pairs.join(ra, [*block, "key_a"]).join(rb, [*block, "key_b"]).select("src", "dst")
    edges = same_key.unionByName(similar).where(F.col("src") != F.col("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias(KEY), F.col("label").alias("group_id"),
                                              "group_size")


def cross_code_school_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of different codes that look like one school (graph-expanded consolidation)."""
    rows = stage(consolidate_frame(spark, tables_dir, PRESETS["graph_expanded"])
                 .select(KEY, "zip", "country", "best_school_name"), "cross_code_rows")
    return cross_code_groups_from(rows)


def source_field_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merged row and address field, the differing non-null values the sources hold.

    Survivorship keeps the first source's value; this lists where that choice hides a
    disagreement, for review. One row per (merged row, field) with two or more distinct
    values: hs_ceeb_code, field, the distinct values sorted, and the sources holding them
    in order S, E, C, P.
    """
    m = merged(spark, tables_dir, null_tokens=True)
    per_field = []
    for f in ADDRESS_FIELDS:
        held = F.filter(F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"{s.lower()}_{f}").alias("value"))
                                  for s in MERGE_ORDER]), lambda x: x["value"].isNotNull())
        per_field.append(F.struct(F.lit(f).alias("field"), held.alias("held")))
    rows = m.select(KEY, F.explode(F.array(*per_field)).alias("x")).select(KEY, "x.field", "x.held")
    values = F.array_sort(F.array_distinct(F.transform("held", lambda x: x["value"])))
    return (rows.where(F.size(values) >= 2)
            .select(KEY, "field", values.alias("values"),
                    F.transform("held", lambda x: x["source"]).alias("sources")))
