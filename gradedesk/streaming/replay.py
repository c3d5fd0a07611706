"""Replay an archived table through a streaming job, for example for a backfill or a pre-production test."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from gradedesk.session import SHUFFLE_PARTITIONS
from gradedesk.sources.csv_uploads import write_uploads
from gradedesk.sources.files import Folder
from gradedesk.sources.json_lines import write_json_lines
from gradedesk.workspace import create_scratch_folder

_DELIVERY = "delivery"
_DELIVERIES = 3
_SAMPLED_KEYS = 1000
_BYTES_PER_STATE_PARTITION = 2 * 1024**2


def assign_delivery_by_hash(key_col: str, deliveries: int = _DELIVERIES) -> Column:
    """Hash-partition rows into deliveries, ignoring order. Rows with the same key share a delivery."""
    return pmod(xxhash64(key_col), lit(deliveries))


def assign_delivery_by_range(
    df: DataFrame, key_col: str, deliveries: int = _DELIVERIES
) -> Column:
    """Range-partition rows into deliveries of roughly equal size, in ascending key order."""
    sample_df = (
        df.select(key_col)
        .sample(min(1.0, _SAMPLED_KEYS / max(1, df.count())), seed=0)
        .dropna()
    )
    keys = sorted(value for (value,) in sample_df.collect())
    bounds = [
        keys[(len(keys) * i - 1) // deliveries] for i in range(1, deliveries) if keys
    ]
    return sum(((col(key_col) > bound).cast("int") for bound in bounds), lit(0))


@dataclass(frozen=True)
class Replay:
    """Files staged in scratch space, to be moved to a landing folder one delivery at a time."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_records(cls, df: DataFrame, delivery_col: Column) -> "Replay":
        """Stage `df` as JSON Lines, partitioned by the delivery number in `delivery_col`."""
        return cls._prepare(df, delivery_col, write_json_lines)

    @classmethod
    def of_uploads(cls, lines_df: DataFrame, delivery_col: Column) -> "Replay":
        """Stage archived CSV lines as uploads. All lines of a file must belong to the same delivery."""
        return cls._prepare(lines_df, delivery_col, write_uploads)

    @classmethod
    def _prepare(
        cls,
        df: DataFrame,
        delivery_col: Column,
        write_fn: Callable[[DataFrame, str, str], None],
    ) -> "Replay":
        replay = cls(df.sparkSession, create_scratch_folder(df.sparkSession, "replay"))
        write_fn(
            df.withColumn(_DELIVERY, delivery_col),
            f"{replay.folder}/waiting",
            _DELIVERY,
        )
        return replay

    def state_partitions(self) -> int:
        """Return a state partition count based on input size, since each partition writes a file per batch."""
        num_partitions = (
            Folder(self.spark, self.folder).size() // _BYTES_PER_STATE_PARTITION + 1
        )
        return min(num_partitions, int(self.spark.conf.get(SHUFFLE_PARTITIONS)))

    def run(
        self, stream_job: Callable[..., StreamingQuery], **job_kwargs: object
    ) -> None:
        """Replay the deliveries in order. For each, the job resumes from its checkpoint, processes it and stops."""
        staging, landing = (
            Folder(self.spark, f"{self.folder}/{name}")
            for name in ("waiting", "landing")
        )
        landing.create()
        path_kwargs = {
            "landing": landing.existing_uri(),
            "checkpoint": f"{self.folder}/checkpoint",
        }

        def process_available() -> None:
            stream_job(self.spark, **path_kwargs, **job_kwargs).awaitTermination()

        deliveries = sorted(
            staging.names(), key=lambda name: int(name.removeprefix(f"{_DELIVERY}="))
        )
        for name in deliveries:
            staging.move(name, landing, name)
            process_available()
        if not deliveries:
            process_available()
