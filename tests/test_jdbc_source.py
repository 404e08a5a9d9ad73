"""Source metrics pushed into a database: in-process Derby, no server or port."""

import uuid

from pyspark.sql import functions as F

from lakerecon.operators.ledger import source_key_metrics
from lakerecon.sources.database import check_identifier, jdbc_key_metrics, jdbc_schema

import pytest


def test_pushed_aggregate_equals_dataframe_aggregate(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/orders.parquet").select(
        F.col("o_orderkey").alias("O_ORDERKEY"), F.col("o_orderstatus").alias("O_ORDERSTATUS")
    )
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    orders.write.jdbc(url, "APP.ORDERS", properties=props)
    m = jdbc_key_metrics(spark, url, "APP", "ORDERS", "O_ORDERKEY", props).first()
    want = source_key_metrics(orders.withColumn("schema_name", F.lit("APP")), "O_ORDERKEY").first()
    assert (m.row_count, m.distinct_keys, m.key_sum) == (want.row_count, want.distinct_keys, want.key_sum)
    assert jdbc_key_metrics(spark, url, "APP", "ORDERS", None, props).first().row_count == want.row_count
    assert [f.name for f in jdbc_schema(spark, url, "APP", "ORDERS", props).fields] == ["O_ORDERKEY", "O_ORDERSTATUS"]


def test_identifiers_are_checked():
    assert check_identifier("EPISODE_ACCOUNT") == "EPISODE_ACCOUNT"
    with pytest.raises(ValueError):
        check_identifier("x; DROP TABLE y")


def test_report_with_source_metrics_pushed_into_database(spark, sf001):
    from lakerecon.plans.reconcile import reconcile_pairs, schema_list
    from lakerecon.sources.database import jdbc_source_metrics
    from lakerecon.sources.images import ReplicaStore, with_source_metrics
    from tests.helpers import rows

    st = ReplicaStore(spark, sf001)
    img = st.image("EPISODE_ACCOUNT")
    names = ["FINMAIN", "FINBAY", "FINGATE"]
    url = f"jdbc:derby:memory:r{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for s in names:
        part = img.source.where(F.col("schema_name") == s).select(F.col("episode_account_id").alias("EPISODE_ACCOUNT_ID"))
        part.write.jdbc(url, f"{s}.EPISODE_ACCOUNT", properties=props)
    pushed = with_source_metrics(img, jdbc_source_metrics(spark, url, names, "EPISODE_ACCOUNT", "EPISODE_ACCOUNT_ID", props))
    got = reconcile_pairs(spark, schema_list(spark, names), [pushed])
    want = reconcile_pairs(spark, schema_list(spark, names), [img])
    assert rows(got) == rows(want)
