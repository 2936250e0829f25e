"""Whole-table jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clima.llm import (hash_index, metric_tree, minhash, mixing, pieces, repeats, simhash, token_align, token_count,
                       toxicity, url_filter, variants, wrappers)

SITE_RULES = [
    url_filter.site_rule("org", "/", True),
    url_filter.site_rule("example.org", "/es/", False),
    url_filter.site_rule("example.org", "/en/1", False),
    url_filter.site_rule("com", "/fr/", True),
    url_filter.site_rule("com", "/de/", False),
]
#: Hosts of betting and tracking sites, blocked where no site rule decides.
SPAM_GLOBS = ["*.casino-", "*.free-bets.", "*.ads-track."]

#: Shares of all tokens by language and quality grade.
MIX = {"en-good": 0.52, "de-good": 0.14, "fr-good": 0.14, "es-good": 0.11,
       "en-poor": 0.06, "de-poor": 0.01, "fr-poor": 0.01, "es-poor": 0.01}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the site rules for every page URL."""
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), SITE_RULES, SPAM_GLOBS).drop(
        "url")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_count.count_tokens(table(spark, folder, "documents"),
                                    os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048)


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows with the largest integer inner product for every twentieth vector."""
    return metric_tree.exact_top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def hashed_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows that multi-index hashing finds for every twentieth vector."""
    return hash_index.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: SimHash over three-word shingles, at most 3 differing bits."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"), 3, 3)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier in the corpus."""
    return repeats.remove_repeats(table(spark, folder, "documents"), 100).drop("kept")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model trained on the labelled ones."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def graded_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Language and quality grade of every labelled document."""
    grade = F.when(F.col("quality") == 1, "-good").when(F.col("quality") == 0, "-poor")
    return table(spark, folder, "labels").join(table(spark, folder, "documents").select("doc_id", "lang"), "doc_id").select(
        "doc_id", F.concat("lang", grade).alias("domain"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should appear for languages and quality grades to reach their target shares."""
    return mixing.mix_to_targets(table(spark, folder, "documents"), graded_domains(spark, folder), MIX)


def sample_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of every document, seeded by its id."""
    return pieces.encode_pieces(table(spark, folder, "documents"), piece_model())


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.extract_main_text(table(spark, folder, "pages"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words of all documents and the likelier spelling each stands for.

    The documents hold few slips of the pen, so one letter is left out of about every 199th word first.
    """
    words = variants.document_words(table(spark, folder, "documents"))
    return variants.group_variants(variants.with_slips(words, 199))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: sets of five-word shingles that overlap by at least 85%."""
    return minhash.overlap_groups(table(spark, folder, "documents"), 5, 85)


def align_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    rows = token_align.align_tokens(table(spark, folder, "documents"),
                                    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_align.count_links(rows.withColumn("groups_sha256", digest).drop("groups"))
