"""Results do not depend on the number of shuffle partitions or on the join strategy."""

from __future__ import annotations

import os
import tempfile

from ledgerline.plans import analysis, questions
from ledgerline.plans import warehouse as wh_plan
from ledgerline.sources.tables import read_inputs

SETTINGS = {
    "spark.sql.shuffle.partitions": None,
    "spark.sql.autoBroadcastJoinThreshold": None,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": None,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": None,
}


def _load(spark, folder, conf):
    saved = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        inputs = read_inputs(spark, folder)
        wh = wh_plan.full_warehouse_load(
            spark,
            inputs["order_lines"],
            inputs["order_returns"],
            inputs["region_managers"],
            os.path.join(tempfile.mkdtemp(prefix="parts-"), "wh"),
        )
        tables = {name: sorted(map(tuple, wh.table(name).collect()), key=repr) for name in wh_plan.DIMENSION_TABLES}
        tables["fact"] = sorted(map(tuple, wh.fact.drop("line_id").collect()), key=repr)
        tables["customer_totals"] = [tuple(r) for r in questions.customer_totals(wh).collect()]
        tables["summary_by_state"] = [tuple(r) for r in analysis.summarize(wh, "state_or_province").collect()]
        tables["sales_distribution"] = [tuple(r) for r in analysis.sales_distribution(wh).collect()]
        return tables
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_same_results_under_other_partitioning_and_joins(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    a = _load(spark, folder, {"spark.sql.shuffle.partitions": "3"})
    b = _load(
        spark,
        folder,
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        },
    )
    assert a.keys() == b.keys()
    for name in a:
        assert a[name] == b[name], name
