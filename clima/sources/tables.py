"""Reading stored survey tables and raw exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clima.schema import QUESTIONS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A JSON log that grows by one committed row at a time; None if it does not exist. Other errors are raised."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass
class SurveyTables:
    """The six stored survey tables (plus segment assignments when present)."""

    departments: DataFrame
    positions: DataFrame
    locations: DataFrame
    organizational_units: DataFrame
    employees: DataFrame
    feedback_responses: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "SurveyTables":
        return cls(*(read_table(spark, root, n) for n in (
            "departments", "positions", "locations", "organizational_units", "employees", "feedback_responses")))


def publish_views(tables: dict[str, DataFrame]) -> None:
    """Make tables readable from the session's SQL under their names; names in use are replaced."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def read_segments(spark: SparkSession, root: str) -> DataFrame:
    """Stored segment assignments ``(employee_id, cluster, run_id)``."""
    return read_table(spark, root, "segment_assignments")


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Raw export lines as stored, every survey column as text."""
    return read_table(spark, root, "survey_export")


EXPORT_TEXT_COLUMNS = [
    "nome", "email", "email_corporativo", "celular", "area", "cargo", "funcao", "localidade",
    "tempo_de_empresa", "genero", "geracao", "n0_empresa", "n1_diretoria", "n2_gerencia", "n3_coordenacao",
    "n4_area", "data_da_resposta",
] + [c for q in QUESTIONS for c in (q[0], q[1])]

EXPORT_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), False), T.StructField("source_file", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in EXPORT_TEXT_COLUMNS]
)


#: Name of the survey file that a stored file belongs to: its own name, or the partition it is stored under.
FILE_NAME = r"(?:source_file=([^/]+)/[^/]+|([^/]+))$"


def survey_file_name(path: Column) -> Column:
    """The survey file's name in a path. A folder ``source_file=<name>``, as Spark writes it, counts as the file."""
    part = F.regexp_extract(path, FILE_NAME, 1)
    return F.when(part != "", F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))).otherwise(
        F.regexp_extract(path, FILE_NAME, 2))


def list_survey_files(spark: SparkSession, path: str) -> DataFrame:
    """``source_file`` and ``path`` of the survey files under ``path``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select(survey_file_name(F.col("path")).alias("source_file"), "path")


def read_survey_csv(spark: SparkSession, path: str | list[str], multiline: bool = True, after: int = 0) -> DataFrame:
    """Read semicolon-separated, quoted survey CSV files with a header as all-text columns.

    Columns are matched by position to the export layout, so header spelling
    variants do not matter. ``line_no`` counts lines by file name and position,
    from ``after + 1`` on, so that "first" and "last" stay well defined;
    ``source_file`` keeps the file name. ``multiline`` allows quoted line breaks but makes each file one split;
    without them, pass False and a large file is read by several tasks.
    An empty field, quoted or not, reads as NULL.
    """
    return read_survey_files(spark, path, multiline, after).drop("file_line")


def read_survey_files(spark: SparkSession, path: str | list[str], multiline: bool = True, after: int = 0) -> DataFrame:
    """:func:`read_survey_csv` with ``file_line``, which counts the lines of each file from 1."""
    text_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_TEXT_COLUMNS])
    raw = (
        spark.read.option("header", True).option("sep", ";").option("quote", '"').option("escape", '"')
        .option("multiLine", multiline).option("encoding", "UTF-8").option("recursiveFileLookup", True)
        .schema(text_schema).csv(path)
        .withColumn("source_file", survey_file_name(F.col("_metadata.file_path")))
    )
    # Row ids follow line order within each part of a file. A first pass counts
    # the lines of every part; only one row per part reaches the driver.
    raw = raw.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33))
    parts = raw.groupBy("source_file", "_part").agg(F.min("_row"), F.count(F.lit(1))).collect()
    starts, before = [], {}
    for source_file, part, first, count in sorted(parts):
        begun = before.setdefault(source_file, after)  # lines of earlier files
        starts.append((source_file, part, after + 1 - first, begun))
        after += count
    shift = F.broadcast(spark.createDataFrame(starts, "source_file string, _part long, _shift long, _begun long"))
    line_no = F.col("_row") + F.col("_shift")
    return raw.join(shift, ["source_file", "_part"]).select(
        line_no.alias("line_no"), "source_file", (line_no - F.col("_begun")).alias("file_line"), *EXPORT_TEXT_COLUMNS)


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """A file stream over ``path``: a folder that grows with new Parquet files, or one Parquet file.

    A file stream watches a folder, so a single file is read as its folder
    filtered to that file name.
    """
    import os

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    p = path.rstrip("/")
    if os.path.isfile(p):
        return reader.option("pathGlobFilter", os.path.basename(p)).parquet(os.path.dirname(p))
    return reader.parquet(p)
