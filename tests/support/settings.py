"""Spark session settings for hundreds of tiny jobs, which run best with small buffers and the C1 JIT compiler."""

SMALL_JOB_SETTINGS = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    "spark.buffer.pageSize": "1m",
}
