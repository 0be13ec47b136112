"""Size estimates that let operators choose a plan without running a Spark job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIN_BYTES_PER_TASK = 512 << 10
_FORCE_BROADCAST_BYTES = 1 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the sources ``df`` reads. Sources of unknown size count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).computeStats().sizeInBytes()))
        for i in range(sources.size())
    )


def _get_bytes_setting(df: DataFrame, key: str) -> int:
    spark = df.sparkSession
    value = spark.conf.get(key)
    if value.startswith("-"):
        return -1
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(value)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if auto-broadcast is disabled."""
    return _get_bytes_setting(df, "spark.sql.autoBroadcastJoinThreshold")


def get_target_partition_bytes(df: DataFrame) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    return _get_bytes_setting(df, "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_input_bytes(df) <= get_broadcast_threshold(df)


def broadcast_if_tiny(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated input size is very small, regardless of the session threshold."""
    return F.broadcast(df) if estimate_input_bytes(df) <= _FORCE_BROADCAST_BYTES else df


def fits_one_task(df: DataFrame) -> bool:
    return estimate_input_bytes(df) <= get_target_partition_bytes(df)


def is_larger(df: DataFrame, other: DataFrame) -> bool:
    return estimate_input_bytes(df) > estimate_input_bytes(other)


def repartition_if_small(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a small input before expensive work, since Spark would read it in only one or two tasks.

    Inputs that are large or span many files already have enough parallelism and are not shuffled.
    """
    input_bytes = estimate_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if input_bytes >= min(
        get_target_partition_bytes(df),
        cores * _get_bytes_setting(df, "spark.sql.files.openCostInBytes"),
    ):
        return df
    num_tasks = min(cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks, partition_col)
        if num_tasks > 1 and num_tasks > len(df._jdf.inputFiles())
        else df
    )
