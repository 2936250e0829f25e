"""Who owns the survey responses of an employee whose addresses later lines took over.

Every loaded line stands for an employee. It replaces all current employees with its email or its corporate email and
takes over their responses. So each employee has at most one successor: the first later line with either address. The
owner of a response is found by following successors to the end, however long the chain is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clima.operators.common import max_or_zero
from clima.session import materialize

#: Lines of one address that are ordered in one task.
BLOCK_LINES = 65_536


def next_line(lines: DataFrame, address: str, name: str) -> DataFrame:
    """``line_no`` and ``name``, the next line with the same ``address``; lines without a next one are left out.

    A shared address may stand on a large part of all lines, so lines are ordered within blocks of line numbers; only
    the first line of each block is ordered over all of them.
    """
    rows = lines.select("line_no", address, F.floor(F.col("line_no") / BLOCK_LINES).alias("_block"))
    firsts = rows.groupBy(address, "_block").agg(F.min("line_no").alias("_first"))
    later = firsts.select(address, "_block", F.lead("_first").over(Window.partitionBy(address).orderBy("_block")).alias("_later"))
    within = rows.withColumn("_near", F.lead("line_no").over(Window.partitionBy(address, "_block").orderBy("line_no")))
    return within.join(later, [address, "_block"]).select(
        "line_no", F.coalesce("_near", "_later").alias(name)).where(F.col(name).isNotNull())


def successors(employees: DataFrame, lines: DataFrame) -> DataFrame:
    """``node, next``: the line that replaces each replaced employee or line.

    ``employees`` holds ``node``, ``email`` and ``corporate_email`` of the employees before the first line; ``lines``
    holds ``line_no`` (the lines' order) and both addresses. The node of a line is its ``line_no``; the nodes of
    employees must be below all of them.
    """
    found = []
    for address in ("email", "corporate_email"):
        first = lines.groupBy(address).agg(F.min("line_no").alias("next"))
        found += [employees.join(first, address).select("node", "next"),
                  next_line(lines, address, "next").withColumnRenamed("line_no", "node")]
    both = found[0]
    for part in found[1:]:
        both = both.unionByName(part)
    return both.groupBy("node").agg(F.min("next").alias("next"))


def chain_ends(links: DataFrame) -> DataFrame:
    """``node, end``: where the chain of ``next`` that starts at each node ends.

    In every round a node that is not at the end yet looks up where its present stop leads. The stretch covered doubles
    each time, so a chain of n links takes log2(n) rounds. Nodes at the end are not looked up again, so no round joins
    many rows to one end.
    """
    onward = links.select(F.col("node").alias("next"), F.lit(False).alias("last"))
    stops = materialize(links.join(onward, "next", "left").select(
        "node", F.col("next").alias("end"), F.coalesce("last", F.lit(True)).alias("last")), "chains")
    while not stops.where("NOT last").isEmpty():
        onward = stops.select(F.col("node").alias("end"), F.col("end").alias("beyond"), F.col("last").alias("there"))
        moved = stops.where("NOT last").join(onward, "end").select(
            "node", F.col("beyond").alias("end"), F.col("there").alias("last"))
        stops = materialize(stops.where("last").unionByName(moved), "chains")
    return stops.select("node", "end")


def merge_employees(employees: DataFrame, lines: DataFrame, used_ids: DataFrame) -> DataFrame:
    """The employee who holds each employee's and each line's responses after all lines: ``node``, ``end``, ``id``.

    A node is a line number, or minus one minus the id of an employee stored before. ``end`` is the node of the last
    line to take over, or the employee's own. People merged into one keep the id of the one stored first; newcomers get
    ``max(used id) + line_no``.
    """
    people = employees.where("id IS NOT NULL").select(
        (-1 - F.col("id")).cast("long").alias("node"), "email", "corporate_email")
    nodes = people.select("node", (-1 - F.col("node")).alias("own")).distinct().unionByName(
        lines.select(F.col("line_no").alias("node"), (F.col("line_no") + max_or_zero(used_ids, "id")).alias("own")))
    ends = chain_ends(successors(people, lines))
    placed = materialize(nodes.join(ends, "node", "left").select("node", F.coalesce("end", "node").alias("end"), "own"),
                         "owners")
    return placed.join(placed.groupBy("end").agg(F.min("own").alias("id")), "end").select("node", "end", "id")
