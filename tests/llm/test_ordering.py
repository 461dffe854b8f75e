import pytest
from pyspark.sql import functions as F

from tests.support import values
from tidewharf.llm.ordering import with_exclusive_running_totals
from tidewharf.session import session_settings


@pytest.mark.parametrize("slices", ["3", "60"])
def test_running_totals_continue_across_partitions_of_skewed_group(spark, slices):
    df = spark.range(600).selectExpr("id", "if(id % 2 = 0, NULL, id % 7) AS source")
    settings = {
        "spark.sql.shuffle.partitions": slices,
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        actual = values(
            with_exclusive_running_totals(df, ["source"], ["id"], before=F.col("id"))
        )
    assert actual == values(
        df, "*", "sum(id) OVER (PARTITION BY source ORDER BY id) - id"
    )
