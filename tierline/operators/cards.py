"""Activity by card number. A card gets multiple member keys when it is renamed or used at another brand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.scores import map_activity_to_subject
from tierline.operators.scoring import subject_totals, apply_weights, with_scores
from tierline.operators.weights import Weights
from tierline.schemas import MEMBER


def find_cards_with_multiple_keys(activity: DataFrame) -> DataFrame:
    """Return cards with more than one member key, with statistics on how their rows are distributed."""
    # Wrap values in a struct so that count(DISTINCT) includes null.
    count_aliases = {
        "name": "name_count",
        "brandid": "brand_count",
        "copid": "company_count",
    }
    return (
        activity.filter("vipid IS NOT NULL")
        .groupBy(*MEMBER)
        .agg(F.expr("count(*) AS key_rows"))
        .groupBy("vipid")
        .agg(
            F.expr("count(*) AS member_keys"),
            *(
                F.expr(f"count(DISTINCT struct({column})) AS {alias}")
                for column, alias in count_aliases.items()
            ),
            F.expr("sum(key_rows) AS activity_rows"),
            F.expr("max(key_rows) AS largest_key_rows"),
        )
        .filter("member_keys > 1")
    )


def score_cards(activity: DataFrame, weights: Weights) -> DataFrame:
    """Compute one score per subject and card, labelled with the card's most recently loaded name.

    Rows that map to no subject can still supply the name. Subjects are pivoted into columns and
    then unpivoted, so each subject row gets the name without a join.
    """
    card_activity = activity.filter("vipid IS NOT NULL")
    members = (
        card_activity.withColumns(
            {"classification": map_activity_to_subject(), "value": weights.row_value()}
        )
        .groupBy(*MEMBER)
        .agg(
            F.expr("TIMESTAMP_NTZ '1970-01-01' - max(load_time) AS age"),
            *(
                F.expr(f"sum(if(classification = {s.id}, value, NULL)) AS {s.name}")
                for s in weights.subjects
            ),
        )
    )
    subject_structs = ", ".join(
        f"struct({s.id} AS classification, count({s.name}) AS member_keys, sum({s.name}) AS freq)"
        for s in weights.subjects
    )
    cards = (
        members.groupBy("vipid")
        .agg(
            F.expr("min(if(name IS NULL, NULL, struct(age, name))).name AS name"),
            F.expr(f"array({subject_structs}) AS subjects"),
        )
        .selectExpr("vipid", "name", "inline(subjects)")
        .filter("member_keys > 0")
    )
    scores = with_scores(
        cards, subject_totals(apply_weights(card_activity, weights)), weights
    )
    return scores.select(
        "classification", "vipid", "name", "member_keys", "freq", "fraction"
    )
