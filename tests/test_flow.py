import os
import tempfile
import time
from collections import Counter
from merchlink.plans.common import write_and_read_parquet


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


# Made-up standardized records: surr_key, id, firm_name, bus_name, addr_line1, city, state, zip5.
RECORDS = [
    ("f_1", "1", "ACME", "ACME #2", "1 OAK ST", "SALEM", "VT", "01000"),
    ("f_2", "2", "ACME", "ACME", "9 ELM ST", "NOWHERE", "VT", "09999"),
    ("f_3", "3", "ACME", "ACME", "8 ELM ST", "NOWHERE", "VT", "09999"),
    ("f_4", "4", "ACME", "THE ACME", "7 ELM ST", "ELSEWHERE", "VT", "09998"),
    ("f_5", "5", "ZENITH", "ZENITH", "", "", "", ""),
    ("f_5", "5", "ZENITH", "ZENITH", "", "", "", ""),
]
STANDARD = "surr_key string, id string, firm_name string, bus_name string, addr_line1 string, city string, state string, zip5 string"


def _standard(spark):
    return spark.createDataFrame(RECORDS, STANDARD).selectExpr("*", "'' zip4", "'USA' country", "'ok' comments")


def test_written_steps_leave_no_shuffle_files(spark):
    local = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(local.getAllFiles()) if f.getName().startswith("shuffle_")}
    before = files()
    counted = write_and_read_parquet(spark.range(1000).selectExpr("id % 7 AS x").groupBy("x").count(), "counted")
    until = time.time() + 20  # files go shortly after the write
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert not files() - before
    assert counted.count() == 7
