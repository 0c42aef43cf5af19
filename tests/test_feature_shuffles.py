"""Feature rows are wide, so adding the small set of category means must not shuffle them."""

from tests.support import day
from tillwise.operators import features
from tillwise.settings import FeatureSettings


def test_category_means_are_joined_without_shuffling_feature_rows(
    spark, spark_conf, capsys
):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    panel_df = spark.createDataFrame(
        [
            (1, day(0), 4, 2, 1, 9.0, 7),
            (2, day(0), 4, 2, 2, 9.0, 7),
            (3, day(0), 4, 2, 5, 9.0, None),
        ],
        "itemid bigint, date date, views bigint, adds bigint, sales bigint, price double, categoryid bigint",
    )

    features_df = features.assemble_features(
        features.add_item_history(panel_df, FeatureSettings()), FeatureSettings()
    )

    features_df.explain()
    assert "hashpartitioning(categoryid" not in capsys.readouterr().out
    assert dict(features_df["itemid", "cat_sales_7d"].collect()) == {
        1: 3,
        2: 3,
        3: None,
    }
