"""Append-only logs of earlier batches' rows, partitioned by date so a batch lists and reads only the partitions it needs.

Data can arrive arbitrarily late, so rows can never be evicted. The streaming state store would also put all rows for a key
in one task, even for hot keys. In a table, old partitions are not read until a late row needs them.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargetrace.session import materialize
from chargetrace.sources.folders import Folder

# Number of days per partition.
PERIOD_DAYS = 32


class DayLog:
    """A Parquet table of ``columns`` and ``batch_id``, partitioned into ``PERIOD_DAYS`` ranges of the date column ``day``.

    A batch retried after an interruption appends the same rows again. Rows are therefore deduplicated on read and
    must be unique within a batch.
    """

    def __init__(self, spark: SparkSession, path: str, day: str, columns: str) -> None:
        self._spark = spark
        self._path = path
        self._day = day
        self._schema = StructType.fromDDL(f"{columns}, batch_id bigint")

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the batch's rows that have a non-null date."""
        dated_rows = df.where(F.col(self._day).isNotNull()).withColumn(
            "batch_id", F.lit(batch_id)
        )
        dated_rows = materialize(dated_rows.to(self._schema))
        period = F.floor(F.unix_date(self._day) / PERIOD_DAYS)
        dated_rows.withColumn("period", period).write.parquet(
            self._path, mode="append", partitionBy="period"
        )
        return dated_rows

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read(lambda period: True)

    def on_days(self, days: Collection[int]) -> DataFrame:
        """Read the rows for the given epoch days, as returned by ``collect_nearby_days``."""
        dates_sql = ", ".join(f"date_from_unix_date({day})" for day in sorted(days))
        periods = {day // PERIOD_DAYS for day in days}
        return self._read(lambda period: period in periods).where(
            f"{self._day} IN ({dates_sql})" if days else "false"
        )

    def since(self, day: int) -> DataFrame:
        """Read the rows dated on or after ``day``, given in days since the Unix epoch."""
        pruned_df = self._read(lambda period: period >= day // PERIOD_DAYS)
        return pruned_df.where(f"{self._day} >= date_from_unix_date({day})")

    def _read(self, partition_filter: Callable[[int], bool]) -> DataFrame:
        """Read matching partitions by path. Given the table root, Spark would list all files before partition pruning."""
        partitions = Folder(self._spark, self._path).glob("period=*")
        paths = [
            path
            for path in partitions
            if partition_filter(int(path.rpartition("=")[2]))
        ]
        return self._spark.read.schema(self._schema).parquet(*paths).distinct()


def collect_nearby_days(df: DataFrame, day: Column | str, margin: int = 0) -> set[int]:
    """Collect the epoch days within ``margin`` days of any row's date. Date cardinality bounds the size of the result."""
    distinct_days = df.select(F.unix_date(day)).dropna().distinct().collect()
    return {
        nearby_day
        for (epoch_day,) in distinct_days
        for nearby_day in range(epoch_day - margin, epoch_day + margin + 1)
    }
