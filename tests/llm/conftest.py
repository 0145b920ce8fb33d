import pytest
from pyspark.sql import functions as F


@pytest.fixture()
def documents(spark):
    """Makes documents of texts, numbered from 0, with columns that have nothing to do with them."""

    def make(*texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return rows.withColumns({"id": F.lit("x"), "key": F.lit(1), "label": F.lit(2), "hash": F.lit(3)})

    return make


@pytest.fixture()
def join_plan(spark, capsys):
    """Gives the plan of a table in a session that broadcasts nothing by its size."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")

    def explained(df):
        capsys.readouterr()
        df.select("*").explain()
        return capsys.readouterr().out

    yield explained
    spark.conf.set(setting, before)
