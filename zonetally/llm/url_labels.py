"""Training labels for the URL model, loaded from the data directory or generated synthetically as a fallback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.llm.url_filter import ALLOW, BLOCK
from zonetally.runtime import glob_paths
from zonetally.sources.tables import load_table

# Keywords in the names of commonly blocklisted sites: gambling, adult content, drug spam, advertising and
# tracking, scams and piracy.
BLOCKED_TOPICS = (
    *("betting", "bets", "casino", "jackpot", "lottery", "poker", "roulette", "slots"),
    *("adult", "erotic", "escort", "porn", "xxx"),
    *("pills", "steroids", "viagra"),
    *("ads", "adserver", "clicks", "popunder", "tracker"),
    *("keygen", "payday", "phish", "spam", "torrent", "warez"),
)
# Keywords in the names of sites to keep in a corpus: reference, news, education, public bodies and hobbies.
ALLOWED_TOPICS = (
    *("archive", "dictionary", "docs", "encyclopedia", "library", "museum", "wiki"),
    *("gazette", "herald", "journal", "news", "weather"),
    *("college", "history", "research", "school", "science", "university"),
    *("city", "council", "health"),
    *("books", "forum", "garden", "music", "recipes", "travel"),
)


def url_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``url_labels`` table (``url``, ``verdict``) if it exists, or use ``generate_synthetic_labels``."""
    if glob_paths(spark, f"{data_dir}/url_labels{{,.parquet}}"):
        return load_table(spark, data_dir, "url_labels")
    return generate_synthetic_labels(spark)


def generate_synthetic_labels(spark: SparkSession, n_urls: int = 4_000) -> DataFrame:
    """Generate labelled URLs with and without a topic keyword in the host or path. A quarter are blocked.

    All other URL components have the same distribution in both classes, so the model does not learn spurious
    correlations with a TLD or language.
    """

    def random_choice(salt: str, choices: Sequence[str]) -> Column:
        return F.lit(list(choices))[F.pmod(F.hash("id", F.lit(salt)), len(choices))]

    def random_word(salt: str) -> Column:
        return F.translate(
            F.hex(F.hash("id", F.lit(salt))), "0123456789ABCDEF", "aeioubcdghlmnrst"
        )

    category = F.col("id") % 4
    topic = F.when(category == 0, random_choice("topic", BLOCKED_TOPICS)).when(
        category == 1, random_choice("topic", ALLOWED_TOPICS)
    )
    slug = F.concat(
        random_choice("before", ("", "", "best-", "my", "top-")),
        F.coalesce(topic, random_word("topic")),
        random_choice("after", ("", "", "-hub", "-online", "24", "zone")),
    )
    slug_in_path = F.col("id") % 5 == 0
    url = F.format_string(
        "https://%s%s.%s/%s%s%s",
        random_choice("subdomain", ("", "www.", "m.", "blog.")),
        F.when(slug_in_path, random_word("site")).otherwise(slug),
        random_choice("suffix", ("com", "org", "net", "info", "io")),
        random_choice("section", ("", "en/", "de/", "es/", "fr/", "page/")),
        F.when(slug_in_path, slug).otherwise(F.pmod(F.hash("id"), 1000).cast("string")),
        random_choice("ending", ("", "/", ".html")),
    )
    return spark.range(n_urls).select(
        url.alias("url"), F.when(category == 0, BLOCK).otherwise(ALLOW).alias("verdict")
    )
