"""Admit raw rows into a book under every standing rule.

Tables load parents first (students, courses, enrollments, categories,
assignments, scores) and, within a table, in ascending order of the row (id
first, then the other columns). A row is admitted when it passes its row rules
and references, and no earlier admitted row has its id or its unique key.

Row rules and references need only the loaded parents, so they are one pass of
broadcast or shuffle joins. Most rows share neither id nor unique key with
another row and are decided by that pass. Among the others, a row that comes
first in every key group is admitted, and every row sharing a key with it is
refused. What this leaves open are chains of conflicts, in which a row depends
on rows that depend on others. They fall into connected components, and each
component is settled in the order of its rows as they stream through one task.
So the number of steps does not grow with the length of a chain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.text import ci
from markbook.operators.checks import hundred, union_all, violations
from markbook.operators.components import connected_components, contracted
from markbook.sources.store import stage
from markbook.sources.schema import PRIMARY_KEY, SCHEMAS, TEXT_LIMITS, UNIQUE_KEYS, required_columns


#: The tables that must be loaded before each table, as its rows refer to them.
PARENTS = {
    "students": (),
    "courses": (),
    "enrollments": ("students", "courses"),
    "categories": ("courses",),
    "assignments": ("courses", "categories"),
    "scores": ("enrollments", "assignments"),
}


@dataclass(frozen=True)
class Loaded:
    """One table's outcome: the admitted rows and the refused distinct rows, each with one rule it breaks.

    Refused rows also tell whether they are ``contested``: whether another row, or a copy, has their id or a unique key of theirs.
    """

    table: DataFrame
    refused: DataFrame


def _rules(*checks: tuple[Column, str]) -> Column:
    flags = F.array(*[F.when(failed, F.lit(name)) for failed, name in checks])
    return F.filter(flags, lambda r: r.isNotNull())


def _row_checks(table: str) -> list[tuple[Column, str]]:
    checks = [(F.col(c).isNull(), f"nn_{table}_{c}") for c in required_columns(table)]
    checks += [(F.char_length(c) > n, f"type_{table}_{c}") for c, n in TEXT_LIMITS.get(table, {}).items()]
    ranges = {
        "categories": [((F.col("weight_percentage") < 0) | (F.col("weight_percentage") > hundred()),
                        "chk_category_weight")],
        "assignments": [(F.col("max_points") <= 0, "chk_assignment_max_points")],
        "scores": [(F.col("score") < 0, "chk_score_nonnegative")],
    }
    return checks + ranges.get(table, [])


def _exists(df: DataFrame, parent: DataFrame, columns: list[str], name: str) -> DataFrame:
    keys = parent.select(*columns).dropDuplicates().withColumn(name, F.lit(True))
    return df.join(keys, columns, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def _with_references(table: str, df: DataFrame, parents: dict[str, DataFrame]) -> tuple[DataFrame, list]:
    """Join the loaded parents a table refers to; returns the frame and its reference checks."""
    checks: list[tuple[Column, str]] = []
    if table == "enrollments":
        df = _exists(df, parents["students"], ["student_id"], "_student")
        df = _exists(df, parents["courses"], ["course_id"], "_course")
        checks += [(~F.col("_student"), "fk_enrollment_student"), (~F.col("_course"), "fk_enrollment_course")]
    elif table == "categories":
        df = _exists(df, parents["courses"], ["course_id"], "_course")
        checks += [(~F.col("_course"), "fk_category_course")]
    elif table == "assignments":
        cats = parents["categories"]
        totals = cats.groupBy("course_id").agg(F.sum("weight_percentage").alias("_total"))
        df = _exists(df, parents["courses"], ["course_id"], "_course")
        df = _exists(df, cats, ["course_id", "category_id"], "_category")
        df = df.join(totals, "course_id", "left")
        checks += [
            (~F.col("_course"), "fk_assignment_course"),
            (F.col("_total").isNull(), "no_categories"),
            (F.col("_total") != hundred(), "weights_not_100"),
            (~F.col("_category"), "fk_assignment_course_category"),
        ]
    elif table == "scores":
        targets = parents["assignments"].select("assignment_id", "course_id", "max_points").withColumn(
            "_assignment", F.lit(True)
        )
        df = df.join(targets, ["assignment_id", "course_id"], "left")
        df = _exists(df, parents["enrollments"], ["student_id", "course_id"], "_enrolled")
        checks += [
            (F.col("_assignment").isNull(), "fk_score_assignment_course"),
            (~F.col("_enrolled"), "fk_score_enrollment"),
            (F.col("score") > F.col("max_points"), "score_above_max"),
        ]
    return df, checks


def _first_rule(checks: list[tuple[Column, str]]) -> Column:
    """The name of the first failing check, or null when every check passes."""
    return F.get(_rules(*checks), 0) if checks else F.lit(None).cast("string")


def _key_columns(table: str, raw: DataFrame) -> tuple[list[tuple[str, list[str]]], dict[str, Column]]:
    """The keys no two loaded rows may share: the id, then the declared unique keys.

    Each key is a list of columns. Text is compared ignoring case and accents, in columns of its own, which come second; all else is
    compared as it is, so that rows carry nothing twice.
    """
    texts = {name for name, kind in raw.dtypes if kind == "string"}
    unique = {rule: columns for rule, (owner, columns) in UNIQUE_KEYS.items() if owner == table}
    keys = [(f"pk_{table}", [PRIMARY_KEY[table]])]
    keys += [(rule, [f"_key_{c}" if c in texts else c for c in columns]) for rule, columns in unique.items()]
    return keys, {f"_key_{c}": ci(c) for columns in unique.values() for c in columns if c in texts}


def _all_present(names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])


def _with_contested(rows: DataFrame, pk: str, keys: list[tuple[str, list[str]]]) -> DataFrame:
    """``rows`` with ``_contested``: whether another row, possibly a copy, has the same id or unique key, or the id is missing.

    Keys that several rows have are few. They are written first, so that Spark knows their number and need not shuffle all rows to meet them.
    """
    contested = F.col(pk).isNull()
    joined = rows
    for i, (_, names) in enumerate(keys):
        groups = rows.where(_all_present(names)).groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        shared = stage(groups.select(*names), "load-shared-keys").withColumn(f"_c{i}", F.lit(True))
        joined = joined.join(shared, names, "left")
        contested = contested | F.col(f"_c{i}").isNotNull()
    return joined.withColumn("_contested", contested).drop(*(f"_c{i}" for i in range(len(keys))))


def _admit_round(open_rows: DataFrame, keys: list[tuple[str, list[str]]]) -> DataFrame:
    """A first look at the contested rows: ``rule`` null for admitted rows, a key rule for refused ones, or
    ``_open`` for rows that depend on others.

    A row is admitted when it is first (smallest ``_order``) in each of its key groups; a null key part never
    matches, so such a key does not constrain the row. The group minima come from partial aggregations, so a hot
    key is reduced before it is shuffled. A row that is not admitted is refused by the first key it shares with an
    admitted row; admitted rows are unique per key, so these joins add no rows.
    """
    cand = open_rows
    wins = []
    for i, (_, names) in enumerate(keys):
        firsts = (
            open_rows.where(_all_present(names)).groupBy(*names).agg(F.min("_order").alias(f"_m{i}"))
        )
        cand = cand.join(firsts, names, "left")
        wins.append(F.col(f"_m{i}").isNull() | (F.col(f"_m{i}") == F.col("_order")))
    cand = cand.withColumn("_win", reduce(lambda a, b: a & b, wins)).drop(*[f"_m{i}" for i in range(len(keys))])
    winners = cand.where("_win")
    blocked = []
    for i, (rule, names) in enumerate(keys):
        taken = winners.where(_all_present(names)).select(*names, F.lit(True).alias(f"_b{i}"))
        cand = cand.join(taken, names, "left")
        blocked.append((F.col(f"_b{i}").isNotNull() & ~F.col("_win"), rule))
    refused_by = reduce(lambda acc, b: acc.when(b[0], F.lit(b[1])), blocked[1:], F.when(*blocked[0]))
    decided = F.when(F.col("_win"), F.lit(None).cast("string")).otherwise(F.coalesce(refused_by, F.lit("_open")))
    return cand.withColumn("rule", decided).drop("_win", *[f"_b{i}" for i in range(len(keys))])


def _settle_chains(open_rows: DataFrame, keys: list[tuple[str, list[str]]]) -> DataFrame:
    """Decide rows in their order, each by those before it: ``rule`` is null for admitted rows, else the first key that an admitted row has.

    Key groups and components are known by the number of a row in them, so the tasks compare numbers only, whatever the type of a key.
    """
    rows = stage(open_rows.withColumn("_row", F.monotonically_increasing_id()), "load-chains")
    linked = rows
    for i, (_, names) in enumerate(keys):
        firsts = rows.where(_all_present(names)).groupBy(*names).agg(F.min("_row").alias(f"_g{i}"))
        linked = linked.join(firsts, names, "left")
    groups = [f"_g{i}" for i in range(len(keys))]
    linked = stage(linked.select("_row", "_order", *groups), "load-groups")
    edges = linked.select(F.col("_row").alias("a"), F.explode(F.array(*groups)).alias("b"))
    roots = connected_components(contracted(edges)).withColumnRenamed("node", "_row")
    placed = linked.join(roots, "_row", "left").withColumn("root", F.coalesce("root", "_row"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component, taken = None, set()
        for batch in batches:
            verdicts = []
            for root, *own in zip(*(batch.column(name).to_pylist() for name in ("root", *groups)), strict=True):
                if root != component:
                    component, taken = root, set()
                held = [key for key in enumerate(own) if key[1] is not None]
                blocked = next((at for at, group in held if (at, group) in taken), None)
                if blocked is None:
                    taken.update(held)
                verdicts.append(blocked)
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(verdicts, pa.int32())], names=["_row", "_by"])

    ordered = placed.repartition("root").sortWithinPartitions("root", "_order").select("root", "_row", *groups)
    decided = ordered.mapInArrow(settle, "_row long, _by int")
    rule = F.get(F.array(*(F.lit(rule) for rule, _ in keys)), F.col("_by"))
    return rows.drop("rule").join(decided, "_row").withColumn("rule", rule).drop("_row", "_by")


def load_table(table: str, raw: DataFrame, parents: dict[str, DataFrame]) -> Loaded:
    """Admit the rows of one raw table given its already loaded parent tables.

    Exact copies collapse to one row first. The returned frames read tables
    written to the shared folder, so writing both computes each row once.
    """
    cols = SCHEMAS[table].names
    pk = PRIMARY_KEY[table]
    keys, texts = _key_columns(table, raw)

    def with_keys(df: DataFrame) -> DataFrame:
        return df.withColumns(texts) if texts else df

    flagged = _with_contested(with_keys(raw.select(*cols)), pk, keys).drop(*texts)
    rows, ref_checks = _with_references(table, flagged, parents)
    staged = stage(rows.select(*cols, _first_rule(_row_checks(table) + ref_checks).alias("rule"), "_contested"), f"load-{table}")
    contested = stage(staged.where("_contested").drop("_contested").dropDuplicates(), f"load-{table}")
    alone = staged.where("not _contested").withColumnRenamed("_contested", "contested")
    decided = [contested.where("rule is not null")]
    # Rows are taken by id, then by their other columns.
    order = F.struct(F.col(pk), *[F.col(c) for c in cols if c != pk])
    open_rows = with_keys(contested.where("rule is null").withColumn("_order", order))
    looked_at = stage(_admit_round(open_rows, keys).drop(*texts), f"load-{table}")
    decided.append(looked_at.where("rule is null or rule <> '_open'").select(*cols, "rule"))
    chains = looked_at.where("rule = '_open'")
    if not chains.isEmpty():
        decided.append(stage(_settle_chains(with_keys(chains), keys).select(*cols, "rule"), f"load-{table}"))
    result = union_all([alone, *(rows.withColumn("contested", F.lit(True)) for rows in decided)])

    if table == "categories":
        over = (
            result.where(F.col("rule").isNull())
            .groupBy("course_id")
            .agg(F.sum("weight_percentage").alias("_sum"))
            .where(F.col("_sum") > hundred())
            .select("course_id", F.lit(True).alias("_over"))
        )
        result = result.join(over, "course_id", "left").withColumn(
            "rule",
            F.when(F.col("rule").isNull() & F.col("_over").isNotNull(), F.lit("weights_exceed_100")).otherwise(
                F.col("rule")
            ),
        )

    loaded = result.where(F.col("rule").isNull()).select(*cols)
    refused = result.where(F.col("rule").isNotNull()).select(*cols, "rule", "contested")
    return Loaded(loaded, refused)


def quarantine_rows(table: str, refused: DataFrame) -> DataFrame:
    """Refused rows of a table as violation rows keyed by the row's id."""
    return violations(refused, table, F.col("rule"), PRIMARY_KEY[table])


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def load_summary(table: str, raw: DataFrame, loaded: DataFrame, refused: DataFrame) -> DataFrame:
    """One row: rows read (copies included), loaded and refused (distinct rows) for a table."""
    parts = union_all(
        [
            raw.select(F.lit(1).alias("_r"), F.lit(0).alias("_l"), F.lit(0).alias("_x")),
            loaded.select(F.lit(0).alias("_r"), F.lit(1).alias("_l"), F.lit(0).alias("_x")),
            refused.select(F.lit(0).alias("_r"), F.lit(0).alias("_l"), F.lit(1).alias("_x")),
        ]
    )
    counts = parts.agg(
        _total("_r").alias("rows_read"), _total("_l").alias("rows_loaded"), _total("_x").alias("rows_rejected")
    )
    return counts.select(F.lit(table).alias("table_name"), "*")
