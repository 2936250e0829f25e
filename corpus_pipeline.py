"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is written as Parquet and read again as
the next stage's documents. All but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clima.llm import mixing, pieces, queries, repeats, simhash, toxicity
from clima.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.fit(queries.table(spark, folder, "documents"), queries.table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < toxicity.THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs, 3, 3)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without strings of 100 bytes that start earlier; those of which nothing is left go.

    Null texts become empty. Rows that share an id are told apart by their length.
    """
    done = repeats.remove_repeats(docs, 100).where("kept <> '' OR n_removed = 0").groupBy("doc_id", "n_bytes").agg(
        F.max("kept").alias("kept"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("bytes before")
    rest = docs.select(*[c for c in docs.columns if c not in ("text", "n_chars")], size)
    new = {"text": done["kept"], "n_chars": F.length(done["kept"]).cast("long")}
    return rest.join(done, (rest["doc_id"] == done["doc_id"]) & (rest["bytes before"] == done["n_bytes"])).select(
        *[(new[c] if c in new else rest[c]).alias(c) for c in docs.columns])


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that languages and quality grades reach their shares of all tokens.

    Rows that share an id are repeated alike, by their mean rate.
    """
    rates = mixing.mix_to_targets(docs, queries.graded_domains(spark, folder), queries.MIX).groupBy("doc_id").agg(
        F.avg("rate").alias("rate"))
    times = rates.select("doc_id", mixing.copies(F.col("rate"), F.col("doc_id")).alias("times")).where("times > 0")
    return docs.join(times, docs["doc_id"] == times["doc_id"]).withColumn(
        "number of the copy", F.explode(F.sequence(F.lit(1), times["times"]))).select(*[docs[c] for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return pieces.encode_pieces(docs, queries.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_domains),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs, base = queries.table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
