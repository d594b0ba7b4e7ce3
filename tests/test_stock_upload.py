"""The stock upload keeps UTC ranges and warehouse codes exact, whatever the process's time zone."""

import os
import subprocess
import sys

JOB = """
import sys
from pyspark.sql import SparkSession
from sparkminer.plans import stock
from sparkminer.sources import jdbc
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
url, props = jdbc.derby_url(sys.argv[1] + "/db"), dict(jdbc.DERBY_PROPERTIES)
rows = spark.range(72).selectExpr(
    "id as ID", "timestamp_seconds(1740787200 + id * 3600) as STOCK_DATE", "'007' as WAREHOUSE_ID", "repeat('x', 600) as ITEM_NAME",
    "1 as OPENING_STOCK", "1 as RECEIPTS", "1 as ISSUES", "cast(1 as decimal(10,2)) as UNIT_VALUE")
jdbc.write_jdbc(rows, url, "ITEM_STOCK", "overwrite", props, column_types="WAREHOUSE_ID VARCHAR(64)")
out = stock.upload_stock(spark, url, "ITEM_STOCK", "007", "2025-03-02 00:00:00", "2025-03-03 00:00:00", sys.argv[1] + "/out", props)
print("FOUND", out.count(), {r.warehouse_id for r in out.collect()}, sorted(r.id for r in out.collect())[:1])
"""


def test_upload_in_new_york(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": root}
    run = subprocess.run([sys.executable, "-c", JOB, str(tmp_path)], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert "FOUND 25 {'007'} [24]" in run.stdout, run.stderr[-2000:]
