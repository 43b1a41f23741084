"""Results do not depend on the session time zone."""

import pytest

from panelcast.plans import jobs
from tests.helpers import bag

NAMES = ["training_features", "scoring_features", "feed_as_of", "restatement_log", "quarterly_metrics"]


def non_timestamp_bag(df):
    keep = [f.name for f in df.schema.fields if f.dataType.typeName() not in ("timestamp", "timestamp_ntz")]
    return bag(df, keep)


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_in_utc_and_new_york(spark, tiny_dir, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = non_timestamp_bag(getattr(jobs, name)(spark, tiny_dir))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = non_timestamp_bag(getattr(jobs, name)(spark, tiny_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other
