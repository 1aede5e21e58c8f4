"""Models that store their parameters in tables, because the parameter count grows with the number of owners."""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TableModel:
    """Base class for model dataclasses whose fields are all DataFrames."""

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        for table in fields(self):
            getattr(self, table.name).write.parquet(f"{path}/{table.name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(
            **{
                table.name: spark.read.parquet(f"{path}/{table.name}")
                for table in fields(cls)
            }
        )
