"""Category weights that total exactly 100."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.operators.changes import Change
from markbook.operators.checks import violations

#: 100 percent in hundredths.
_WHOLE = 10_000


def repair_weights(categories: DataFrame, changes: DataFrame) -> Change:
    """Scale the weights of courses that don't total 100.00 to the nearest ones in the same proportions that do.

    A course's wanted weights are those of its change set, with 0 for categories it leaves out, or the stored ones if it has none, lists a
    category twice, or has a weight that is null or outside 0-100. Each category gets its exact share cut to hundredths, and the
    hundredths still missing go to the largest parts cut off, ties to the smaller id. All of it is whole numbers.
    Refused: courses with a null or negative wanted weight, or a total of 0.
    """
    new = F.col("new_weight_percentage")
    sound = changes.groupBy("course_id").agg(
        (F.count(F.lit(1)) == F.count_distinct("category_id")).alias("once"), F.min(F.coalesce(new.between(0, 100), F.lit(False))).alias("fit")
    )
    sets = sound.where("once and fit").select("course_id", F.lit(True).alias("_set"))
    listed = changes.join(sets, "course_id", "left_semi").select("course_id", "category_id", "new_weight_percentage")
    wanted = F.when(F.col("_set"), F.coalesce(new, F.lit(0))).otherwise(F.col("weight_percentage")).cast("decimal(5,2)")
    scope = categories.join(sets, "course_id", "left").join(listed, ["course_id", "category_id"], "left").withColumn("wanted_weight", wanted)

    course = Window.partitionBy("course_id")  # a course has few categories
    cents = (F.col("wanted_weight") * 100).cast("long")
    totals = scope.withColumns({"_cents": cents, "_total": F.sum(cents).over(course), "_least": F.min(F.coalesce(cents, F.lit(-1))).over(course)})
    shares = totals.where(f"_least >= 0 and _total > 0 and _total <> {_WHOLE}").withColumns(
        {"_share": F.expr(f"_cents * {_WHOLE} div _total"), "_cut": F.expr(f"_cents * {_WHOLE} % _total")}
    )
    place = F.row_number().over(course.orderBy(F.desc("_cut"), "category_id"))
    missing = F.lit(_WHOLE) - F.sum("_share").over(course)
    repaired = ((F.col("_share") + (place <= missing).cast("long")) / F.lit(100)).cast("decimal(5,2)")
    rows = shares.select("category_id", "course_id", "wanted_weight", repaired.alias("repaired_weight"))

    table = categories.join(rows.select("category_id", "course_id", "repaired_weight"), ["category_id", "course_id"], "left").select(
        "category_id", "course_id", "category_name", F.coalesce("repaired_weight", "weight_percentage").alias("weight_percentage")
    )
    hopeless = totals.where("_least < 0 or _total = 0").select("course_id", F.when(F.col("_least") < 0, "chk_category_weight").otherwise("weights_total_0").alias("rule"))
    return Change(rows, table, violations(hopeless.distinct(), "categories", F.col("rule"), "course_id"))

