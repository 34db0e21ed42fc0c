"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Two sets that meet the threshold share a shingle in their prefixes, the rarest few of each (Xiao et al., "Efficient
similarity joins for near duplicate detection", 2008). Sets with the same prefix and size pass or fail every filter
together, so they are filtered as one group, and only group pairs that pass are expanded and verified (Bouros, Ge and
Mamoulis, "Spatio-textual similarity joins", 2012). Identical sets are deduplicated up front.

A cluster of near duplicates has quadratically many edges, but only a few are needed to connect it. The connected
components search therefore first compares each group with a single leader. Groups are split into *cells*: the sets
of a group that are in the same component, or that have no component yet. The exact join then only pairs cells that
are not already known to be connected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.llm.documents import (
    KEY,
    select_with_key,
    scratch_for,
    unpack_rows,
    pack_row,
    without,
)
from zonetally.llm.ngrams import PartitionSizing
from zonetally.llm.shingle_sets import SimilarityThreshold, shingle_sets
from zonetally.operators.joins import hot_keys, join_on, salted_join
from zonetally.operators.neighbours import connected_components
from zonetally.runtime import ScratchSpace, materialize

_MAX_LEADER_PASSES = 8
_CELLS_PER_TILE = 256
_CELL_COLUMNS = ("cell", "component", "size", "rest")


def near_duplicates(
    docs: DataFrame,
    threshold: SimilarityThreshold = SimilarityThreshold(),
    packing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``digest``, ``n_shingles``, ``component_id``, ``component_size`` and ``representative`` for
    each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle yields a single
    shingle. ``component_id`` is the smallest id in the component, including the row's own. Among the rows with that
    id, those with the smallest digest are flagged as ``representative``.

    A null, empty or blank text has no shingles and forms a singleton component. Duplicate rows match each other.
    Long texts are never truncated. Null ids sort last, so ``component_id`` is null only if all its ids are. Empty
    input returns an empty result. Other columns are ignored.
    """
    with scratch_for(docs) as scratch:
        shingled = shingle_sets(docs, threshold, scratch, packing)
        ranked = shingled.withColumn(
            "rank", F.expr("struct(doc_id IS NULL AS unnamed, doc_id, digest)")
        )
        non_empty = ranked.filter("size > 0").select(
            *KEY, "size", "fingerprint", "rank"
        )
        component_stats = _summarize_components(
            non_empty,
            _PrefixJoin(shingled, threshold, scratch).connected_sets(),
            scratch,
        )
        with_components = salted_join(
            non_empty, component_stats, ["fingerprint"], "left"
        )
        return materialize(
            with_components.unionByName(
                ranked.filter("size = 0"), allowMissingColumns=True
            ).selectExpr(
                *KEY,
                "size AS n_shingles",
                "coalesce(first, rank).doc_id AS component_id",
                "coalesce(n_rows, 1) AS component_size",
                "coalesce(first, rank) = rank AS representative",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Keep one full row per ``near_duplicates`` component, also deduplicating rows with the same id and text."""
    key_counts = (
        near_duplicates(docs, threshold).groupBy(*KEY, "representative").count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT representative OR count > 1"))
    unique_docs = without(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("representative").select(*KEY)
    if repeated_keys.isEmpty():
        return unique_docs
    exact_duplicates = join_on(
        select_with_key(docs, pack_row()),
        repeated_keys,
        KEY,
        "left_semi",
        null_safe=True,
    )
    return unique_docs.union(unpack_rows(exact_duplicates.dropDuplicates(list(KEY))))


def similar_pairs(
    docs: DataFrame,
    threshold: SimilarityThreshold = SimilarityThreshold(),
    packing: PartitionSizing = PartitionSizing(),
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs of distinct shingle sets that meet the threshold, and a mapping from documents to sets.

    The pairs have ``fingerprint_a``, ``fingerprint_b`` and ``jaccard``. The mapping has ``doc_id``, ``digest`` and
    ``fingerprint``, which is null for documents without words. Unlike ``near_duplicates``, the cost grows with the
    number of similar pairs.
    """
    with scratch_for(docs) as scratch:
        shingled = shingle_sets(docs, threshold, scratch, packing)
        edges = _PrefixJoin(shingled, threshold, scratch).all_links()
        return materialize(edges.drop("a", "b")), materialize(
            shingled.select(*KEY, "fingerprint")
        )


def _summarize_components(
    ranked: DataFrame, sets: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the component's minimum rank (``first``) and ``n_rows`` per ``fingerprint``, omitting singletons."""
    fingerprint_stats = ranked.groupBy("fingerprint").agg(
        F.min("rank").alias("first"), F.count("*").alias("n_rows")
    )
    with_components = fingerprint_stats.join(
        sets.select("fingerprint", "component"), "fingerprint", "left"
    )
    non_singletons = scratch.materialize(
        with_components.filter("n_rows > 1 OR component IS NOT NULL")
    )
    connected = non_singletons.filter("component IS NOT NULL")
    component_stats = connected.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
    )
    merged = salted_join(
        connected.select("fingerprint", "component"), component_stats, ["component"]
    )
    return scratch.materialize(
        merged.unionByName(non_singletons.filter("component IS NULL"))
    )


class _PrefixJoin:
    """Prefix-filtered self-join over the distinct sets with enough shared shingles to meet the threshold."""

    def __init__(
        self, shingled: DataFrame, threshold: SimilarityThreshold, scratch: ScratchSpace
    ):
        self._percent = threshold.percent
        self._store = scratch.materialize
        distinct_sets = (
            shingled.filter("shared IS NOT NULL")
            .drop(*KEY)
            .dropDuplicates(["fingerprint"])
        )
        self._sets = self._store(
            distinct_sets.withColumn("set_no", F.monotonically_increasing_id())
        )
        self._names = self._sets.select("set_no", "fingerprint", "prefix_group")
        self._unlinked = self._names.withColumn("component", F.lit(None).cast("bigint"))

    def all_links(self) -> DataFrame:
        members = self._in_cells(self._unlinked)
        return self._verified(
            self._all_candidates(self._contested_prefixes(members), members)
        )

    def connected_sets(self) -> DataFrame:
        """Label each set with its connected ``component``, or null if it matches no other set."""
        edge_dfs = []
        pair_budget = None
        sets = self._unlinked
        for iteration in range(_MAX_LEADER_PASSES + 1):
            members = self._in_cells(sets)
            entries = self._contested_prefixes(members, iteration)
            n_entries, n_pairs = entries.selectExpr(
                "sum(n_sets)", "sum(if(settled, 0, n_sets * (crowd - 1D)))"
            ).first()
            if not n_entries:
                return sets
            pair_budget = pair_budget or 2 * n_entries
            if n_pairs <= pair_budget or iteration == _MAX_LEADER_PASSES:
                break
            edges = self._store(
                self._verified(self._leader_candidates(entries, members)).select(
                    "a", "b"
                )
            )
            if edges.isEmpty():
                break
            edge_dfs.append(edges)
            sets = self._with_components(edge_dfs)
        remaining_edges = self._verified(self._all_candidates(entries, members))
        return self._with_components(
            [*edge_dfs, self._store(remaining_edges.select("a", "b"))]
        )

    def _with_components(self, edge_dfs: list[DataFrame]) -> DataFrame:
        roots = connected_components(
            reduce(DataFrame.union, edge_dfs).selectExpr(
                "string(a) AS a", "string(b) AS b"
            )
        )
        components = roots.selectExpr(
            "bigint(node) AS set_no", "bigint(root) AS component"
        )
        return self._store(self._names.join(components, "set_no", "left"))

    def _in_cells(self, sets: DataFrame) -> DataFrame:
        """Label each set with its ``cell`` id (the cell's minimum ``set_no``) and the cell's size, ``n_sets``."""
        cell_keys = ["prefix_group", "component"]
        cells = sets.groupBy(cell_keys).agg(
            F.min("set_no").alias("cell"), F.count("*").alias("n_sets")
        )
        return self._store(
            salted_join(sets, cells, cell_keys, null_safe=True).select(
                "set_no", "cell", "component", "n_sets"
            )
        )

    def _contested_prefixes(self, members: DataFrame, iteration: int = 0) -> DataFrame:
        """Build an index entry for each cell and prefix ``shingle`` that could match a set not yet connected to it.

        ``rest`` is the set's suffix length, including this shingle, and ``crowd`` is the number of sets with the
        shingle in their prefix. ``settled`` flags the cells of the shingle's largest component, which need not be
        compared with each other. ``other`` is the shingle's leader. The first iteration picks the cell with the
        smallest fraction of rarer shingles, as it is closest to what the sets have in common. Later iterations pick
        one pseudorandomly.
        """
        prefix_expr = f"slice(shared, 1, int(size(shared) - ({self._percent} * size + 99) DIV 100 + 1))"
        cells = members.filter("set_no = cell").join(
            self._sets.selectExpr("*", f"{prefix_expr} AS prefix"), "set_no"
        )
        entries = self._store(
            cells.selectExpr("*", "size(shared) AS n_shared")
            .selectExpr(
                "cell",
                "component",
                "n_sets",
                "size",
                "n_shared",
                "posexplode(prefix) AS (place, shingle)",
            )
            .selectExpr(
                "shingle",
                "cell",
                "component",
                "n_sets",
                "size",
                "bigint(n_shared - place) AS rest",
            )
        )
        leader_score = "double(rest) / size" if iteration == 0 else "0D"
        component_stats = entries.groupBy("shingle", "component").agg(
            F.expr("sum(n_sets) AS n_sets"),
            F.expr("min(size) AS least_size"),
            F.expr(
                f"max(struct({leader_score} AS merit, xxhash64({iteration}, cell) AS lot, {', '.join(_CELL_COLUMNS)})) AS other"
            ),
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            F.expr("sum(n_sets) AS crowd"),
            F.expr("sum(if(component IS NULL, n_sets, 1)) AS n_parties"),
            F.expr("max_by(component, if(component IS NULL, 0, n_sets)) AS largest"),
            F.expr("min(least_size) AS least_size"),
            F.expr("max(other) AS other"),
        )
        candidate_entries = salted_join(
            entries, self._store(shingle_stats.filter("n_parties > 1")), ["shingle"]
        )
        return self._store(
            candidate_entries.filter(
                self._can_link("rest", "size", "least_size")
            ).selectExpr(
                "shingle",
                *_CELL_COLUMNS,
                "n_sets",
                "crowd",
                "other",
                "coalesce(component = largest, false) AS settled",
            )
        )

    def _leader_candidates(self, entries: DataFrame, members: DataFrame) -> DataFrame:
        """Pair each set with at most one leader: that of its most frequent prefix shingle that passes the filters."""
        eligible_entries = entries.filter(self._passes_filters())
        leaders = eligible_entries.groupBy("cell").agg(
            F.expr("max(struct(crowd, other)).other.cell AS b")
        )
        probe_sets = members.filter("component IS NULL OR set_no = cell")
        return (
            salted_join(probe_sets, leaders, ["cell"])
            .selectExpr("set_no AS a", "b")
            .filter("a != b")
        )

    def _all_candidates(self, entries: DataFrame, members: DataFrame) -> DataFrame:
        """Return all set pairs from cells that share a prefix shingle, pass the filters and may be unconnected."""
        # In a matching pair, the shared shingle occurs early enough in the smaller set to match a set of equal size.
        smaller = entries.filter(self._can_link("rest", "size", "size")).select(
            "shingle", "settled", *_CELL_COLUMNS
        )
        larger = entries.selectExpr(
            "shingle",
            "explode(if(settled, array(false), array(false, true))) AS settled",
            f"struct({', '.join(_CELL_COLUMNS)}) AS other",
        )
        joined = self._tiled_join(smaller, larger, ["shingle", "settled"])
        order_filter = "(size < other.size OR size = other.size AND cell <= other.cell)"
        cell_pairs = joined.filter(
            f"{order_filter} AND {self._passes_filters()}"
        ).selectExpr("cell", "other.cell AS other_cell")
        left_sets = salted_join(
            members.selectExpr("cell", "set_no AS a"),
            self._store(cell_pairs.distinct()),
            ["cell"],
        )
        right_sets = members.selectExpr("cell AS other_cell", "set_no AS b")
        pairs = self._tiled_join(self._store(left_sets), right_sets, ["other_cell"])
        return pairs.filter("cell != other_cell OR a < b").select("a", "b")

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs (``a``, ``b``) that meet the threshold, with fingerprints and ``jaccard``."""
        pairs = candidates = self._store(candidates)
        for side in ("b", "a"):
            sets = self._sets.selectExpr(
                f"set_no AS {side}", f"struct(fingerprint, size, shared) AS set_{side}"
            )
            pairs = salted_join(pairs, sets, [side], hot=hot_keys(candidates, [side]))
        with_overlap = pairs.withColumn(
            "overlap",
            F.expr("bigint(size(array_intersect(set_a.shared, set_b.shared)))"),
        )
        return with_overlap.filter(
            self._can_link("overlap", "set_a.size", "set_b.size")
        ).selectExpr(
            "a",
            "b",
            "set_a.fingerprint AS fingerprint_a",
            "set_b.fingerprint AS fingerprint_b",
            "overlap / (set_a.size + set_b.size - overlap) AS jaccard",
        )

    def _tiled_join(
        self, left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Equi-join two DataFrames, splitting each key's pairs into bounded tiles to spread skew across tasks."""

        def count_bands(df: DataFrame, axis: str) -> DataFrame:
            return df.groupBy(join_keys).agg(
                F.expr(f"int(ceil(count(*) / {_CELLS_PER_TILE})) AS n_{axis}s")
            )

        def assign_tiles(
            df: DataFrame, hashed_axis: str, replicated_axis: str
        ) -> DataFrame:
            return salted_join(df, grid, join_keys).selectExpr(
                *df.columns,
                f"pmod(hash({', '.join(df.columns)}), n_{hashed_axis}s) AS {hashed_axis}",
                f"explode(sequence(0, n_{replicated_axis}s - 1)) AS {replicated_axis}",
            )

        grid = self._store(
            count_bands(left, "tile_row").join(
                count_bands(right, "tile_column"), join_keys
            )
        )
        tile_keys = [*join_keys, "tile_row", "tile_column"]
        return assign_tiles(left, "tile_row", "tile_column").join(
            assign_tiles(right, "tile_column", "tile_row"), tile_keys
        )

    def _passes_filters(self) -> str:
        """Build a SQL predicate that applies the positional filter and excludes cells in the same component.

        At the first shingle that two cells share, the smaller ``rest`` is an upper bound on their overlap.
        """
        positional_filter = self._can_link(
            "least(rest, other.rest)", "size", "other.size"
        )
        return f"{positional_filter} AND coalesce(component != other.component, true)"

    def _can_link(self, overlap: str, size: str, other_size: str) -> str:
        return f"{100 + self._percent} * {overlap} >= {self._percent} * ({size} + {other_size})"
