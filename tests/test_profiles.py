"""Test persisted customer profiles and reuse of the churn model that scores them."""

from datetime import date

import pytest

from tests.helpers import assert_matches_sql, assert_same_rows
from tillhouse.models.churn import CUTOFF, churn_prediction
from tillhouse.plans.profiles import refresh_profiles
from tillhouse.rehearsals.gold import UNSCORED_PROFILES_SQL, customer_profile_refresh
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.retail import Retail


@pytest.mark.parametrize("data", ["messy", "empty"])
def test_all_customers_have_profiles_and_only_active_customers_are_scored(
    spark, request, data
):
    profiles_df = customer_profile_refresh(spark, request.getfixturevalue(data))
    assert_matches_sql(
        profiles_df.drop("churn_probability"),
        request.getfixturevalue(data),
        UNSCORED_PROFILES_SQL,
    )
    assert profiles_df.filter(
        "(churn_status = 'Active') != ((churn_probability BETWEEN 0 AND 1) <=> true)"
    ).isEmpty()


def test_later_session_reuses_saved_model_and_overwrites_only_its_date(
    spark, lake, messy, empty
):
    other_date = date(2024, 12, 1)
    initial_table = refresh_profiles(lake, CUTOFF, Retail(spark, messy))
    for folder in (messy, empty):
        table = refresh_profiles(
            Lakehouse(spark, lake.root, f"{lake.prefix}later_"),
            other_date,
            Retail(spark, folder),
        )
    assert (
        table.current.folders == initial_table.current.folders
        and len(lake.folder("models").matching("*")) == 1
    )

    columns = ["customer_id", "churn_probability"]
    expected = churn_prediction(spark, messy).select(columns).collect()
    assert_same_rows(
        spark.table(table.name).select(columns).dropna().collect(), expected
    )
