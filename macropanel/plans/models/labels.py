"""Label suggestions for uncurated series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.operators.classify import predict_labels
from macropanel.operators.lookups import lookup
from macropanel.operators.ranking import with_global_row_number
from macropanel.operators.upsert import keep_first, union_by_name
from macropanel.plans.series.inputs import read_sheet
from macropanel.storage.scratch import stage_to_parquet
from macropanel.storage.store import Store


def series_label_suggestions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_every: int = 5,
) -> DataFrame:
    """Train a classifier on curated titles and publish label suggestions for unlabelled series.

    One in every ``test_every`` labelled series is held out and published with role ``test``, so
    that users can estimate the accuracy of the rows with role ``suggest``.
    """
    curated = read_sheet(spark, input_dir, "curated").filter(all_not_null("indicator"))
    labelled = with_global_row_number(_first_title_per_series(curated), ["series_id"])
    unlabelled = _first_title_per_series(read_sheet(spark, input_dir, "stored")).join(
        labelled, "series_id", "left_anti"
    )
    is_test = F.col("position") % test_every == 0
    to_predict = stage_to_parquet(
        union_by_name(
            labelled.filter(is_test).selectExpr(
                "series_id", "'test' AS role", "text", "label"
            ),
            unlabelled.selectExpr("series_id", "'suggest' AS role", "text"),
        )
    )
    predictions = lookup(
        to_predict, predict_labels(labelled.filter(~is_test), to_predict), ["text"]
    )
    return Store(spark, output_dir).publish(
        "series_label_suggestions",
        predictions.selectExpr(
            "series_id", "role", "text AS title", "label AS actual", "prediction"
        ),
    )


def _first_title_per_series(sheet: DataFrame) -> DataFrame:
    rows = sheet.filter(all_not_null("series_id", "title")).selectExpr(
        "series_id", "title AS text", "indicator AS label", "row_id"
    )
    return keep_first(rows, ["series_id"], ["row_id"])
