"""Import of raw survey export lines into the stored survey tables.

The import is a handful of set-oriented steps instead of a per-line loop:
rename and type the export columns, extend the dimensions with unseen values,
look up foreign keys with broadcast joins, merge employees so that the latest
line per personal or corporate email wins, and append one response per
accepted line. Lines that cannot be loaded are returned with the first reason
they fail rather than aborting the load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clima.functions.scores import coerce_score, parse_response_date, trim_space
from clima.operators.common import bounded_broadcast, fresh_id, max_or_zero, number_in_order
from clima.schema import DIMENSIONS, EMPLOYEE_COLUMNS, ORG_LEVELS, PROFILE_COLUMNS, QUESTIONS, SCORE_COLUMNS

REJECT_ORDER = ["email", "date", "department", "position", "location", "org_unit", "employee"]


# ---------------------------------------------------------------- column mapping

def map_survey_columns(export: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename Portuguese export columns to model columns, all values kept as text; ``keep`` names further columns.

    The phone number is dropped; the response date becomes
    ``response_date_text``; score columns take their model names and comments
    the model name plus ``_comment``.
    """
    cols = [F.col("line_no"), F.col("source_file"), *map(F.col, keep)]
    cols += [F.col(src).alias(dst) for src, dst in PROFILE_COLUMNS]
    cols += [F.col(c) for c in ORG_LEVELS]
    cols.append(F.col("data_da_resposta").alias("response_date_text"))
    for score_src, comment_src, score_dst, comment_dst in QUESTIONS:
        cols.append(F.col(score_src).alias(score_dst))
        cols.append(F.col(comment_src).alias(comment_dst))
    return export.select(*cols)


def coerce_scores(mapped: DataFrame) -> DataFrame:
    """The eight text scores as integers (see :func:`clima.functions.scores.coerce_score`)."""
    return mapped.select("line_no", *[coerce_score(F.col(c)).alias(c) for c in SCORE_COLUMNS])


def parse_response_dates(mapped: DataFrame, formats: list | None = None) -> DataFrame:
    """The response date text as ``timestamp_ntz`` to the second, NULL when unparseable."""
    return mapped.select("line_no", parse_response_date(F.col("response_date_text"), formats).alias("response_date"))


def clean_email(c: Column) -> Column:
    """Trimmed email with case kept; blank gives NULL."""
    t = trim_space(c)
    return F.when(t != "", t)


# ---------------------------------------------------------------- dimensions

def extend_dimension(values: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows plus unseen non-null key tuples with new ids.

    ``values`` has ``line_no`` and the key columns; ``stored`` has ``id`` and
    the key columns. New tuples are numbered after the stored maximum id, in
    order of the first line where each occurs. Matching is exact text. The
    new tuples are numbered by a distributed sort (:func:`number_in_order`),
    so even a flood of junk values never lands in one task. The result is
    cached: every line is looked up in it.
    """
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    firsts = values.where(cond).groupBy(*keys).agg(F.min("line_no").alias("_first"))
    new = firsts.join(stored.select(*keys), keys, "left_anti")
    numbered = number_in_order(new, "_first", "_rn").select(
        (F.col("_rn") + max_or_zero(stored, "id")).cast("long").alias("id"), *keys)
    return stored.select("id", *keys).unionByName(numbered).cache()


def build_dimensions(mapped: DataFrame, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Extend the department, position and location tables with export values.

    ``stored`` maps table name (``departments``, ``positions``, ``locations``)
    to the stored table; the result maps the same names to extended tables
    with the stored column names.
    """
    out = {}
    for _, export_col, table, value_col, _ in DIMENSIONS:
        values = mapped.select("line_no", F.col(export_col).alias(value_col))
        out[table] = extend_dimension(values, stored[table].select("id", value_col), [value_col])
    return out


def dimensions_long(extended: dict[str, DataFrame]) -> DataFrame:
    """Extended dimensions in long form ``(dimension, id, value)``."""
    parts = [
        extended[table].select(F.lit(dim).alias("dimension"), "id", F.col(value_col).alias("value"))
        for dim, _, table, value_col, _ in DIMENSIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_org_units(mapped: DataFrame, stored: DataFrame) -> DataFrame:
    """Extend the organisational units with new complete five-level paths."""
    return extend_dimension(mapped.select("line_no", *ORG_LEVELS), stored.select("id", *ORG_LEVELS), ORG_LEVELS)


def resolve_foreign_keys(mapped: DataFrame, dims: dict[str, DataFrame], org_units: DataFrame) -> DataFrame:
    """Attach the four dimension ids by exact text; mark the first failed lookup.

    ``dims`` and ``org_units`` are the extended tables. They are small and of
    checked size, so they are broadcast. Returns every mapped column plus the
    four ids and ``fk_reject`` (NULL when all four ids are found).
    """
    out = mapped
    for dim, export_col, table, value_col, id_col in DIMENSIONS:
        lookup = bounded_broadcast(dims[table].select(F.col("id").alias(id_col), F.col(value_col).alias("_v")))
        out = out.join(lookup, out[export_col] == lookup["_v"], "left").drop("_v")
    org = bounded_broadcast(org_units.select(F.col("id").alias("org_unit_id"), *[F.col(c).alias("_" + c) for c in ORG_LEVELS]))
    cond = None
    for c in ORG_LEVELS:
        e = out[c] == org["_" + c]
        cond = e if cond is None else cond & e
    out = out.join(org, cond, "left").drop(*["_" + c for c in ORG_LEVELS])
    reason = F.when(F.col("department_id").isNull(), "department").when(
        F.col("position_id").isNull(), "position").when(
        F.col("location_id").isNull(), "location").when(
        F.col("org_unit_id").isNull(), "org_unit")
    return out.withColumn("fk_reject", reason)


# ---------------------------------------------------------------- employees

def candidate_rows(resolved: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Employee candidate rows with their order key ``_key = (_src, _ord)``.

    Stored employees come first (``_src`` 0, ordered by id) unless they carry
    the ``line_no`` of the export line they were loaded from; export lines
    whose four lookups succeeded and whose trimmed emails are present follow
    in ``line_no`` order.
    """
    attrs = [c for c in EMPLOYEE_COLUMNS if c not in ("id", "email", "corporate_email")]
    lines = resolved.where(F.col("fk_reject").isNull()).select(
        F.lit(1).alias("_src"), F.col("line_no").alias("_ord"),
        clean_email(F.col("email")).alias("email"), clean_email(F.col("corporate_email")).alias("corporate_email"),
        *[F.col(c) for c in attrs],
    ).where(F.col("email").isNotNull() & F.col("corporate_email").isNotNull())
    rows = lines
    if stored is not None:
        stored_rows = stored.select(
            F.lit(0).alias("_src"), F.col("id").cast("long").alias("_ord"),
            clean_email(F.col("email")).alias("email"), clean_email(F.col("corporate_email")).alias("corporate_email"),
            *[F.col(c) for c in attrs],
        )
        rows = stored_rows.unionByName(lines)
    return rows.withColumn("_key", F.struct("_src", "_ord"))


def email_winners(rows: DataFrame) -> DataFrame:
    """The latest row per email (by ``_key``); a grouped ``max_by`` that combines map-side."""
    others = [c for c in rows.columns if c != "email"]
    return rows.groupBy("email").agg(F.max_by(F.struct(*others), "_key").alias("r")).select("email", "r.*")


def corp_winners(rows: DataFrame) -> DataFrame:
    """The latest ``_key`` per corporate email."""
    return rows.groupBy("corporate_email").agg(F.max("_key").alias("_key"))


def survivors_with_ids(by_email: DataFrame, by_corp: DataFrame, stored: DataFrame,
                       used_ids: DataFrame | None = None) -> DataFrame:
    """Rows latest for both their email and their corporate email, with stable ids.

    A survivor keeps the stored id of the stored employee with its email, else
    of the one with its corporate email (unless another survivor took that id
    by email); otherwise its id is ``max(id) + line_no`` over ``used_ids``,
    by default those stored.
    """
    survivors = by_email.join(by_corp, ["corporate_email", "_key"], "left_semi")
    stored_keys = stored.select(
        F.col("id").alias("_sid"), clean_email(F.col("email")).alias("_se"), clean_email(F.col("corporate_email")).alias("_sc"))
    by_e = survivors.join(stored_keys.select(F.col("_sid").alias("_id_e"), F.col("_se").alias("email")), "email", "left")
    by_c = by_e.join(stored_keys.select(F.col("_sid").alias("_id_c"), F.col("_sc").alias("corporate_email")),
                     "corporate_email", "left")
    taken = by_c.where(F.col("_id_e").isNotNull()).select(F.col("_id_e").alias("_id_c"))
    corp_free = by_c.join(taken, "_id_c", "left_anti").select("email", F.col("_id_c").alias("_id_c_ok"))
    ids = by_c.join(corp_free, "email", "left").withColumn("_old", F.coalesce("_id_e", "_id_c_ok"))
    new_id = F.when(F.col("_src") == 1, fresh_id(F.col("_ord"), stored if used_ids is None else used_ids))
    return ids.withColumn("id", F.coalesce("_old", new_id).cast("long")).select(*EMPLOYEE_COLUMNS, "_key")


def upsert_employees(resolved: DataFrame, stored: DataFrame, used_ids: DataFrame | None = None) -> DataFrame:
    """Merge export lines into stored employees; the latest row per email wins.

    Candidates are the stored employees, ordered before every line, and the
    lines whose four lookups succeeded and whose trimmed emails are present,
    ordered by ``line_no``. A row survives if no later row shares its email or
    its corporate email. Survivors are the rows latest for their email that
    are also latest for their corporate email: two grouped maxima that
    aggregate partially on the map side, so a shared kiosk email holding a
    large share of all lines never lands in one task. Ids follow
    :func:`survivors_with_ids`.
    """
    rows = candidate_rows(resolved, stored)
    return survivors_with_ids(email_winners(rows), corp_winners(rows), stored, used_ids).drop("_key")


def match_employee(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``employee_id``: the employee with the line's trimmed email, else its corporate email.

    Employee emails are unique among survivors, so each join adds at most one
    match per line; a hot email (a shared kiosk) is a skewed probe key that
    AQE's skew-join handling splits.
    """
    by_e = employees.select(F.col("id").alias("_eid_e"), clean_email(F.col("email")).alias("_em"))
    by_c = employees.select(F.col("id").alias("_eid_c"), clean_email(F.col("corporate_email")).alias("_cm"))
    out = lines.withColumn("_e", clean_email(F.col("email"))).withColumn("_c", clean_email(F.col("corporate_email")))
    out = out.join(by_e, out["_e"] == by_e["_em"], "left").join(by_c, out["_c"] == by_c["_cm"], "left")
    return out.withColumn("employee_id", F.coalesce("_eid_e", "_eid_c")).drop("_e", "_c", "_em", "_cm", "_eid_e", "_eid_c")


def employee_moves(stored: DataFrame, employees: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Where the responses of employees merged away belong: ``(employee_id, survivor_id)``.

    A stored employee that is not among ``employees`` moves to the one with its
    email, else with its corporate email; without either, ``survivor_id`` is
    NULL. ``earlier`` moves are carried on to where their survivors moved.
    """
    gone = stored.join(employees.select("id"), "id", "left_anti").select(F.col("id").alias("gone_id"), "email", "corporate_email")
    moves = match_employee(gone, employees).select(
        F.col("gone_id").cast("long").alias("employee_id"), F.col("employee_id").cast("long").alias("survivor_id"))
    return carry_moves(moves, earlier)


def carry_moves(moves: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``moves`` and the ``earlier`` ones, whose survivors may have moved on by now."""
    if earlier is None:
        return moves
    onward = moves.select(F.col("employee_id").alias("survivor_id"), F.col("survivor_id").alias("next_id"), F.lit(True).alias("moved"))
    carried = earlier.join(onward, "survivor_id", "left").select(
        "employee_id", F.when(F.col("moved"), F.col("next_id")).otherwise(F.col("survivor_id")).alias("survivor_id"))
    return carried.unionByName(moves)


# ---------------------------------------------------------------- survey files

def check_lines(lines: DataFrame) -> DataFrame:
    """Lines of survey files with typed scores and date, clean addresses and ``reason``: the first check a line fails.

    The dimension tables take up any value that is present, so a lookup fails only where a value is missing.
    """
    typed = map_survey_columns(lines, [c for c in ["file_line"] if c in lines.columns]).withColumns({
        "email": clean_email(F.col("email")), "corporate_email": clean_email(F.col("corporate_email")),
        "response_date": parse_response_date(F.col("response_date_text")),
        **{c: coerce_score(F.col(c)) for c in SCORE_COLUMNS}})
    missing = lambda *names: F.greatest(*[F.col(c).isNull() for c in names]) if len(names) > 1 else F.col(names[0]).isNull()
    checks = [("email", ["email", "corporate_email"]), ("date", ["response_date"]), ("department", ["department"]),
              ("position", ["position"]), ("location", ["location"]), ("org_unit", ORG_LEVELS)]
    return typed.withColumn("reason", F.coalesce(*[F.when(missing(*names), reason) for reason, names in checks]))


# ---------------------------------------------------------------- whole import

@dataclass
class ImportResult:
    """Everything one import produces, as lazy DataFrames."""

    departments: DataFrame
    positions: DataFrame
    locations: DataFrame
    organizational_units: DataFrame
    employees: DataFrame
    new_responses: DataFrame  # with line_no lineage
    rejects: DataFrame  # line_no, source_file, reason
    lines: DataFrame  # every line with typed values, ids and reject reason


def import_lines(export: DataFrame, departments: DataFrame, positions: DataFrame, locations: DataFrame,
                 organizational_units: DataFrame, employees: DataFrame, feedback_responses: DataFrame,
                 load_time: str, date_formats: list | None = None, stage=None,
                 used_employee_ids: DataFrame | None = None) -> ImportResult:
    """Plan the whole import of ``export`` against the stored tables.

    ``load_time`` (``yyyy-MM-dd HH:mm:ss``) stamps ``created_at``. New
    response ids are ``max(stored id) + line_no``. ``stage``, when given,
    stores an intermediate table and returns it read back (``stage(df,
    name)``); it is applied to the merged employees and to the typed lines,
    which every output reads, so neither is computed twice. When the
    stored responses carry a ``line_no`` column (as tables written by
    :func:`clima.plans.ingest.run_import` do), lines already loaded are not
    appended again, so a rerun adds nothing.
    """
    mapped = map_survey_columns(export)
    dims = build_dimensions(mapped, {"departments": departments, "positions": positions, "locations": locations})
    org = build_org_units(mapped, organizational_units)
    resolved = resolve_foreign_keys(mapped, dims, org)
    emps = upsert_employees(resolved, employees, used_employee_ids)
    if stage is not None:
        emps = stage(emps, "employees")

    typed = resolved.select(
        "*",
        parse_response_date(F.col("response_date_text"), date_formats).alias("response_date"),
        *[coerce_score(F.col(c)).alias("_s_" + c) for c in SCORE_COLUMNS],
    )
    matched = match_employee(typed, emps)
    email_ok = clean_email(F.col("email")).isNotNull() & clean_email(F.col("corporate_email")).isNotNull()
    reason = (
        F.when(~email_ok, "email")
        .when(F.col("response_date").isNull(), "date")
        .when(F.col("fk_reject").isNotNull(), F.col("fk_reject"))
        .when(F.col("employee_id").isNull(), "employee")
    )
    lines = matched.withColumn("reject_reason", reason)
    if stage is not None:
        lines = stage(lines, "lines")

    accepted = lines.where(F.col("reject_reason").isNull())
    if "line_no" in feedback_responses.columns:
        accepted = accepted.join(feedback_responses.select("line_no"), "line_no", "left_anti")
    comment_cols = [q[3] for q in QUESTIONS]
    new_responses = accepted.select(
        "line_no",
        fresh_id(F.col("line_no"), feedback_responses).alias("id"),
        "employee_id",
        "response_date",
        *[F.col("_s_" + c).alias(c) for c in SCORE_COLUMNS],
        *comment_cols,
        F.to_timestamp_ntz(F.lit(load_time)).alias("created_at"),
    )
    rejects = lines.where(F.col("reject_reason").isNotNull()).select(
        "line_no", "source_file", F.col("reject_reason").alias("reason"))
    return ImportResult(dims["departments"], dims["positions"], dims["locations"], org, emps,
                        new_responses, rejects, lines)


# ---------------------------------------------------------------- validation

NOT_NULL_RULES = {
    "departments": ["id", "name"],
    "positions": ["id", "title"],
    "locations": ["id", "name"],
    "organizational_units": ["id"],
    "employees": ["id", "name", "email", "corporate_email", "role", "company_tenure"],
    "feedback_responses": ["id", "response_date"],
}
UNIQUE_RULES = {
    "departments": [["id"], ["name"]],
    "positions": [["id"], ["title"]],
    "locations": [["id"], ["name"]],
    "organizational_units": [["id"], ORG_LEVELS],
    "employees": [["id"], ["email"], ["corporate_email"]],
    "feedback_responses": [["id"]],
}
RANGE_RULES = {"feedback_responses": [(c, 0 if c == "enps_score" else 1, 10) for c in SCORE_COLUMNS]}
FK_RULES = [
    ("employees", "department_id", "departments"),
    ("employees", "position_id", "positions"),
    ("employees", "location_id", "locations"),
    ("employees", "org_unit_id", "organizational_units"),
    ("feedback_responses", "employee_id", "employees"),
]


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rule violations per table: not-null, unique, range and foreign key.

    One row per ``(table_name, rule)``, rule named ``<kind>:<column>`` (the
    org path's unique rule is ``unique:path``). NULL passes range, unique and
    foreign-key rules; for unique, every row whose value occurs more than once
    counts. Each table is scanned once for its not-null and range rules.
    """
    parts = []
    for table, cols in NOT_NULL_RULES.items():
        df = tables[table]
        aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in cols]
        aggs += [F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(f"range:{c}")
                 for c, lo, hi in RANGE_RULES.get(table, [])]
        wide = df.agg(*aggs)
        names = [a for a in wide.columns]
        stacked = wide.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("rule"), F.col(f"`{n}`").cast("long").alias("violations")) for n in names
        ])).alias("s")).select(F.lit(table).alias("table_name"), "s.rule", "s.violations")
        parts.append(stacked)
    for table, groups in UNIQUE_RULES.items():
        df = tables[table]
        for keys in groups:
            name = "unique:" + (keys[0] if len(keys) == 1 else "path")
            cond = None
            for k in keys:
                cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
            dup = df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            parts.append(dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(name).alias("rule"), "violations"))
    for child, col, parent in FK_RULES:
        orphans = tables[child].where(F.col(col).isNotNull()).join(
            tables[parent].select(F.col("id").alias(col)), col, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit(child).alias("table_name"), F.lit(f"foreign_key:{col}").alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each stored survey table, duplicates included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Row count of each stored survey table.
TABLE_COUNTS_SQL = """
SELECT 'departments' AS table_name, COUNT(*) AS row_count FROM departments
UNION ALL SELECT 'positions', COUNT(*) FROM positions
UNION ALL SELECT 'locations', COUNT(*) FROM locations
UNION ALL SELECT 'organizational_units', COUNT(*) FROM organizational_units
UNION ALL SELECT 'employees', COUNT(*) FROM employees
UNION ALL SELECT 'feedback_responses', COUNT(*) FROM feedback_responses
"""


def _coerced_score_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS INTEGER) END")


# The eight export scores of each line as integers: white space trimmed, plain
# decimal numbers truncated toward zero, anything else NULL.
COERCE_SCORES_SQL = "SELECT line_no, " + ", ".join(
    f"{_coerced_score_sql(src)} AS {dst}" for src, _, dst, _ in QUESTIONS) + " FROM survey_export"


def _extended_dimension_sql(dimension: str, table: str, value_col: str, export_col: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension, id, {value_col} AS value FROM {table}
UNION ALL
SELECT '{dimension}', (SELECT COALESCE(MAX(id), 0) FROM {table}) + ROW_NUMBER() OVER (ORDER BY first_line), value
FROM (SELECT {export_col} AS value, MIN(line_no) AS first_line FROM survey_export
      WHERE {export_col} IS NOT NULL AND {export_col} NOT IN (SELECT {value_col} FROM {table})
      GROUP BY {export_col})"""


# Department, position and location tables extended with unseen export values;
# new ids follow the stored maximum in order of first appearance.
BUILD_DIMENSIONS_SQL = "\nUNION ALL".join([
    _extended_dimension_sql("department", "departments", "name", "area"),
    _extended_dimension_sql("position", "positions", "title", "cargo"),
    _extended_dimension_sql("location", "locations", "name", "localidade"),
])

# Organisational units extended with unseen complete five-level export paths.
BUILD_ORG_UNITS_SQL = """
SELECT id, n0_empresa, n1_diretoria, n2_gerencia, n3_coordenacao, n4_area FROM organizational_units
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM organizational_units) + ROW_NUMBER() OVER (ORDER BY first_line),
       n0_empresa, n1_diretoria, n2_gerencia, n3_coordenacao, n4_area
FROM (SELECT n0_empresa, n1_diretoria, n2_gerencia, n3_coordenacao, n4_area, MIN(line_no) AS first_line
      FROM survey_export x
      WHERE n0_empresa IS NOT NULL AND n1_diretoria IS NOT NULL AND n2_gerencia IS NOT NULL
        AND n3_coordenacao IS NOT NULL AND n4_area IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM organizational_units o
                        WHERE o.n0_empresa = x.n0_empresa AND o.n1_diretoria = x.n1_diretoria
                          AND o.n2_gerencia = x.n2_gerencia AND o.n3_coordenacao = x.n3_coordenacao
                          AND o.n4_area = x.n4_area)
      GROUP BY n0_empresa, n1_diretoria, n2_gerencia, n3_coordenacao, n4_area)
"""


def _trimmed_sql(col: str) -> str:
    return f"regexp_replace({col}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


_DATE_FORMATS_SQL = [
    ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
    ("[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%dT%H:%M:%S"),
    ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    ("[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}", "%d/%m/%Y %H:%M"),
    ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
]

# Response date text parsed by the first whole-text format that gives a real date.
PARSE_RESPONSE_DATES_SQL = "SELECT line_no, CASE " + " ".join(
    f"WHEN regexp_full_match({_trimmed_sql('data_da_resposta')}, '{pattern}') "
    f"THEN try_strptime({_trimmed_sql('data_da_resposta')}, '{fmt}')" for pattern, fmt in _DATE_FORMATS_SQL
) + " END AS response_date FROM survey_export"

# Every export line with its four dimension ids (from the extended tables) and
# the first failed lookup.
RESOLVE_FOREIGN_KEYS_SQL = f"""
WITH dims AS ({BUILD_DIMENSIONS_SQL}),
org AS ({BUILD_ORG_UNITS_SQL}),
ids AS (
  SELECT x.line_no, dd.id AS department_id, dp.id AS position_id, dl.id AS location_id, o.id AS org_unit_id
  FROM survey_export x
  LEFT JOIN (SELECT id, value FROM dims WHERE dimension = 'department') dd ON dd.value = x.area
  LEFT JOIN (SELECT id, value FROM dims WHERE dimension = 'position') dp ON dp.value = x.cargo
  LEFT JOIN (SELECT id, value FROM dims WHERE dimension = 'location') dl ON dl.value = x.localidade
  LEFT JOIN org o ON o.n0_empresa = x.n0_empresa AND o.n1_diretoria = x.n1_diretoria
    AND o.n2_gerencia = x.n2_gerencia AND o.n3_coordenacao = x.n3_coordenacao AND o.n4_area = x.n4_area)
SELECT line_no, department_id, position_id, location_id, org_unit_id,
       CASE WHEN department_id IS NULL THEN 'department' WHEN position_id IS NULL THEN 'position'
            WHEN location_id IS NULL THEN 'location' WHEN org_unit_id IS NULL THEN 'org_unit' END AS reject_reason
FROM ids
"""


def _validation_sql() -> str:
    parts = []
    for table, cols in NOT_NULL_RULES.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, "
                         f"COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM {table}")
        for c, lo, hi in RANGE_RULES.get(table, []):
            parts.append(f"SELECT '{table}', 'range:{c}', COUNT(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) FROM {table}")
    for table, groups in UNIQUE_RULES.items():
        for keys in groups:
            name = "unique:" + (keys[0] if len(keys) == 1 else "path")
            k = ", ".join(keys)
            present = " AND ".join(f"{c} IS NOT NULL" for c in keys)
            parts.append(f"SELECT '{table}', '{name}', COALESCE(SUM(n), 0) FROM "
                         f"(SELECT COUNT(*) AS n FROM {table} WHERE {present} GROUP BY {k} HAVING COUNT(*) > 1)")
    for child, col, parent in FK_RULES:
        parts.append(f"SELECT '{child}', 'foreign_key:{col}', COUNT(*) FROM {child} c WHERE c.{col} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{col})")
    return "\nUNION ALL\n".join(parts)


# Violations per table and rule of the stored survey tables.
VALIDATE_TABLES_SQL = _validation_sql()


def _mapped_columns_sql() -> str:
    mapped = [("line_no", "line_no"), ("source_file", "source_file")] + list(PROFILE_COLUMNS)
    mapped += [(c, c) for c in ORG_LEVELS] + [("data_da_resposta", "response_date_text")]
    for score_src, comment_src, score_dst, comment_dst in QUESTIONS:
        mapped += [(score_src, score_dst), (comment_src, comment_dst)]
    first = ["line_no", "name", "email", "corporate_email", "department", "position", "role", "location",
             "company_tenure", "response_date_text", "enps_score", "enps_comment"]
    by_dst = {dst: src for src, dst in mapped}
    order = first + [dst for _, dst in mapped if dst not in first]
    return ", ".join(f"{by_dst[d]} AS {d}" for d in order)


# Export lines with model column names, every value as text, the phone dropped.
MAP_SURVEY_COLUMNS_SQL = f"SELECT {_mapped_columns_sql()} FROM survey_export"
