"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes a session, the previous stage's output and the data directory, and preserves the input columns
regardless of their names; only the last stage adds columns. All stages process texts of any length without truncation
and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetally.llm.decontamination import drop_contaminated
from zonetally.llm.documents import load_texts
from zonetally.llm.jaccard import drop_near_duplicates
from zonetally.llm.mixing import resample_documents
from zonetally.llm.queries import MIXTURE, N_SHARDS, TOXICITY_CUTOFF, fit_toxicity_model
from zonetally.llm.sharding import assign_shards, store_shards
from zonetally.llm.toxicity import drop_toxic
from zonetally.runtime import ScratchSpace, new_temp_path
from zonetally.sources.tables import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop documents that score at or above the cutoff.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir), TOXICITY_CUTOFF)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Ties on id are broken by a hash of the text, and identical rows are reduced to one. Texts without words are never
    treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the tokens.

    A null source or language is treated as a regular value. Texts without words are dropped, and duplicate rows are
    sampled together.
    """
    return resample_documents(docs, MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle rows into a seeded order that spreads out copies of a document, then split into shards of equal bytes.

    Adds ``size``, ``shard`` and ``slot``, overwriting existing columns with those names. Every row gets a unique slot.
    """
    return assign_shards(docs, N_SHARDS, MIXTURE.seed)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    Shards are written to ``out_dir`` (by default a new path under the shared directory) and can be loaded with
    ``sharding.read_shards``.
    """
    docs = load_texts(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return store_shards(
            final_stage(spark, docs, sf_dir), out_dir or new_temp_path(spark, "shards")
        )
