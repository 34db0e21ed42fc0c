"""Sample sources to target weights by allocating a token budget over a tree of domains, languages and sources."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.llm.documents import (
    KEY,
    select_with_key,
    scratch_for,
    unpack_rows,
    pack_row,
)
from zonetally.llm.expressions import split_on_whitespace
from zonetally.llm.prefix_sums import PrefixSums
from zonetally.operators.joins import salted_join
from zonetally.runtime import ScratchSpace, materialize


@dataclass(frozen=True)
class Weights:
    """Relative weights of sibling nodes at one level. Unlisted and null names default to ``others``."""

    named: Mapping[str, float] = field(default_factory=dict)
    others: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (*self.named.values(), self.others)
        ):
            raise ValueError("weights must be finite and not negative")

    def of(self, name_col: Column) -> Column:
        return _lookup_with_default(
            name_col,
            {key: float(weight) for key, weight in self.named.items()},
            float(self.others),
        )


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling ``budget`` tokens (default: the corpus total) in at most ``max_epochs`` epochs.

    Token counts are read from ``token_column``. If it is not set, word counts are used instead.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domains: Weights = Weights()
    languages: Weights = Weights()
    sources: Weights = Weights()
    budget: int | None = None
    max_epochs: int = 3
    seed: int = 0
    token_column: str | None = None

    def __post_init__(self):
        if self.max_epochs < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "max_epochs must be at least 1 and the budget not negative"
            )

    @property
    def levels(self) -> tuple[Weights, ...]:
        return self.domains, self.languages, self.sources


def leaf_budgets(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the ``available`` tokens and the ``budget`` used by ``mix`` per ``domain``, ``lang`` and ``source``."""
    with scratch_for(docs) as scratch:
        leaves = _compute_leaf_budgets(
            _with_path_and_token_count(docs, mixture), mixture, scratch
        )
        path_exprs = ("path[0] AS domain", "path[1] AS lang", "path[2] AS source")
        return materialize(leaves.selectExpr(*path_exprs, "available", "budget"))


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Sample documents, returning one row per document and ``epoch`` with its ``domain`` and ``n_tokens``.

    ``docs`` must also have ``lang`` and ``source``. Each tree node splits its budget among its children by weight.
    Budget that a child cannot fill within ``max_epochs`` is redistributed to its siblings, and propagates up the tree
    only once they are all exhausted. Each leaf then samples full epochs, plus the prefix of the next epoch that comes
    closest to its budget. Each epoch has its own seeded order, so increasing the budget only adds rows.

    A null language or source is treated as a regular node. Documents with no tokens, such as null and empty texts,
    and those under a node with weight 0 are never sampled. Rows with the same id, including null, and the same text
    are sampled together. Texts are never truncated: one is included if at least half of it fits the budget. Empty
    input returns an empty result. Input columns with the same names as the added ones are overwritten.
    """
    return unpack_rows(
        _sample_documents(docs, mixture).withColumn("domain", F.col("path")[0]),
        "domain",
        "n_tokens",
        "epoch",
    )


def resample_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the same rows as ``mix``, with only the columns of ``docs``."""
    return unpack_rows(_sample_documents(docs, mixture))


def _sample_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    annotated_docs = _with_path_and_token_count(docs, mixture)
    with scratch_for(docs) as scratch:
        doc_metadata = scratch.materialize(annotated_docs.drop("row"))
        leaves = _compute_leaf_budgets(doc_metadata, mixture, scratch)
        epochs = scratch.materialize(
            leaves.selectExpr(
                "path",
                "int(budget DIV available) AS whole_epochs",
                "budget % available AS remainder",
            )
        )
        quotas = materialize(
            epochs.join(
                _compute_sampling_cutoffs(doc_metadata, epochs, mixture, scratch),
                "path",
                "left",
            )
        )

    in_partial_epoch = F.coalesce(
        _sampling_key(mixture) <= F.col("last_draw"), F.lit(False)
    )
    with_copy_counts = salted_join(annotated_docs, quotas, ["path"]).withColumn(
        "copies", F.col("whole_epochs") + in_partial_epoch.cast("int")
    )
    return with_copy_counts.selectExpr(
        "*",
        "explode(if(n_tokens > 0 AND copies > 0, sequence(0, copies - 1), NULL)) AS epoch",
    )


def _with_path_and_token_count(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Annotate each document with its leaf ``path`` (domain, language, source) and ``n_tokens``."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    path = F.array(
        _lookup_with_default(source, mixture.domain_of_source, mixture.default_domain),
        lang,
        source,
    )
    n_tokens = (
        F.col(mixture.token_column)
        if mixture.token_column
        else F.size(split_on_whitespace("text"))
    )
    return select_with_key(
        docs,
        pack_row(),
        path.alias("path"),
        F.greatest(n_tokens, F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def _compute_leaf_budgets(
    annotated_docs: DataFrame, mixture: Mixture, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``path``, ``available`` tokens and integer ``budget`` of each leaf eligible for sampling."""
    weights = F.array(
        *(level.of(F.col("path")[depth]) for depth, level in enumerate(mixture.levels))
    )
    token_totals = (
        annotated_docs.groupBy("path")
        .agg(F.sum("n_tokens").alias("available"))
        .withColumn("weights", weights)
    )
    leaves = scratch.materialize(
        token_totals.filter("available > 0 AND array_min(weights) > 0")
    )

    nodes = scratch.materialize(
        leaves.selectExpr("path", "available", "posexplode(weights) AS (depth, weight)")
        .groupBy(
            "depth",
            "weight",
            F.expr("slice(path, 1, depth) AS parent"),
            F.expr("slice(path, 1, depth + 1) AS node"),
        )
        .agg((F.sum("available") * mixture.max_epochs).alias("capacity"))
        .withColumn("runs_out_at", F.expr("capacity / weight"))
    )
    prefix_sum_columns = {"capacity_before": "capacity", "weight_before": "weight"}
    ranked_nodes = scratch.materialize(
        PrefixSums(
            nodes, ["runs_out_at", "node"], prefix_sum_columns, within=["parent"]
        ).attach()
    )

    total_budget = (
        leaves.agg(F.sum("available")).first()[0]
        if mixture.budget is None
        else mixture.budget
    )
    root = ranked_nodes.filter("depth = 0").selectExpr("parent AS node").distinct()
    budgets = root.withColumn("budget", F.lit(float(total_budget or 0)))
    for depth in range(len(mixture.levels)):
        budgets = _allocate_child_budgets(
            budgets, ranked_nodes.filter(F.col("depth") == depth)
        )
    return leaves.join(
        budgets.selectExpr("node AS path", "bigint(round(budget)) AS budget"), "path"
    )


def _allocate_child_budgets(
    parent_budgets: DataFrame, children: DataFrame
) -> DataFrame:
    """Split each parent's budget by water-filling, allocating ``min(capacity, weight * level)`` to each child.

    Siblings reach capacity in a known order. Each child yields a candidate level by assuming that exactly the
    siblings before it are saturated. A candidate never overestimates and is exact for the first unsaturated child,
    so the maximum candidate is the level that uses up the parent's budget.
    """
    total_weights = children.groupBy("parent").agg(F.sum("weight").alias("all_weight"))
    parents = total_weights.join(
        parent_budgets.withColumnRenamed("node", "parent"), "parent"
    )
    fill_level_expr = F.expr(
        "max((budget - capacity_before) / greatest(all_weight - weight_before, weight)) AS level"
    )
    fill_levels = (
        children.join(parents, "parent").groupBy("parent").agg(fill_level_expr)
    )
    return children.join(fill_levels, "parent").selectExpr(
        "node", "least(capacity, weight * level) AS budget"
    )


def _compute_sampling_cutoffs(
    doc_metadata: DataFrame, epochs: DataFrame, mixture: Mixture, scratch: ScratchSpace
) -> DataFrame:
    """Return each leaf's ``last_draw``: the largest sampling key included in its partial epoch."""
    candidates = salted_join(doc_metadata, epochs.filter("remainder > 0"), ["path"])
    tokens_per_key = scratch.materialize(
        candidates.groupBy(
            "path", "remainder", _sampling_key(mixture).alias("draw")
        ).agg(F.sum("n_tokens").alias("n_tokens"))
    )
    cumulative_tokens = PrefixSums(
        tokens_per_key, ["draw"], {"tokens_before": "n_tokens"}, within=["path"]
    ).attach()
    within_budget = cumulative_tokens.filter(
        "2 * tokens_before + n_tokens <= 2 * remainder"
    )
    return within_budget.groupBy("path").agg(F.max("draw").alias("last_draw"))


def _sampling_key(mixture: Mixture) -> Column:
    """Return the seeded hash that orders documents within their leaf's final, partial epoch."""
    return F.xxhash64(F.lit(mixture.seed), "whole_epochs", *KEY)


def _lookup_with_default(
    key_col: Column, mapping: Mapping[str, str | float], default: str | float
) -> Column:
    if not mapping:
        return F.lit(default)
    return F.coalesce(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))[key_col],
        F.lit(default),
    )
