"""Collect task metrics from the Spark event log, and generate a feed for performance tests."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.files import java_class
from starmart.sources.scratch import materialise

RECORDS, ORDERS, MEMBERS = 20_000, 19_800, 150
# Total bytes of customer names in :func:`long_name_feed`. Product names are the same size.
NAME_BYTES = RECORDS * 1_024
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@dataclass
class Costs:
    """Total shuffle bytes written and the highest peak execution memory of any task."""

    shuffled: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[Costs]:
    """Measure the tasks run inside the block. The yielded metrics are populated on exit."""
    spark_context = spark.sparkContext._jsc.sc()
    costs = Costs()
    conf = spark_context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    with TemporaryDirectory() as log_dir:
        uri = java_class(spark, "java.net.URI")(Path(log_dir).as_uri())
        listener_class = java_class(
            spark, "org.apache.spark.scheduler.EventLoggingListener"
        )
        listener = listener_class(
            "events", spark_context.applicationAttemptId(), uri, conf
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield costs
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_bytes().splitlines():
            if metrics := json.loads(line).get("Task Metrics"):
                costs.shuffled += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                costs.task_memory = max(
                    costs.task_memory, metrics["Peak Execution Memory"]
                )


def long_name_feed(spark: SparkSession) -> DataFrame:
    """Generate raw records with long, incompressible names. The last few have duplicate order ids."""
    order_id = F.col("id") % ORDERS

    def build_name_column(entity: str) -> Column:
        seeds = (
            F.concat(F.lit(f"{entity} {part} "), order_id % MEMBERS)
            for part in range(8)
        )
        return F.concat(*(F.sha2(seed, 512) for seed in seeds)).alias(f"{entity}_name")

    return materialise(
        spark.range(RECORDS, numPartitions=2).select(
            F.col("id").alias("source_seq"),
            F.lit("2024-01-05 10:00:00").cast("timestamp_ntz").alias("received_at"),
            order_id.cast("string").alias("order_id"),
            F.lit("2024-01-05").alias("order_date"),
            build_name_column("customer"),
            F.lit("North").alias("region"),
            build_name_column("product"),
            F.lit("Office").alias("category"),
            F.lit("2.5").alias("unit_price"),
            F.lit("1").alias("quantity"),
        )
    )
