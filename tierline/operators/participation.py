"""Member participation across subjects and the contribution of each activity code."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.schemas import MEMBER
from tierline.subjects import SUBJECTS


def subject_combinations(valid_activity: DataFrame) -> DataFrame:
    """Return the member count and ``share`` for each distinct combination of subjects in the data."""
    subject_flags = [
        F.expr(f"any(classification = {subject.id}) AS {subject.name}")
        for subject in SUBJECTS
    ]
    combinations = (
        valid_activity.groupBy(*MEMBER)
        .agg(*subject_flags)
        .groupBy([subject.name for subject in SUBJECTS])
        .agg(F.expr("count(*) AS members"))
    )
    # Four subjects give at most 15 combinations, so it is safe to collect them into one row.
    return (
        combinations.agg(
            F.expr("collect_list(struct(*)) AS combinations"),
            F.expr("sum(members) AS everyone"),
        )
        .selectExpr("inline(combinations)", "everyone")
        .selectExpr(*combinations.columns, "members / everyone AS share")
    )


def code_contributions(weighted_df: DataFrame) -> DataFrame:
    """Return each activity code's row and member counts, raw and weighted sums, and ``share`` of the subject total."""
    subject_total = F.sum("value_sum").over(Window.partitionBy("classification"))
    return (
        weighted_df.groupBy("acttype", "classification", *MEMBER)
        .agg(
            F.expr("count(*) AS activity_rows"),
            F.expr("sum(`count`) AS count_sum"),
            F.expr("sum(value) AS value_sum"),
        )
        .groupBy("acttype", "classification")
        .agg(
            F.expr("sum(activity_rows) AS activity_rows"),
            F.expr("count(*) AS members"),
            F.expr("sum(count_sum) AS count_sum"),
            F.expr("sum(value_sum) AS value_sum"),
        )
        .withColumns(
            {
                "total": subject_total.cast("double"),
                "value_sum": F.expr("CAST(value_sum AS double)"),
            }
        )
        .withColumn("share", F.try_divide("value_sum", "total"))
        .drop("total")
    )
