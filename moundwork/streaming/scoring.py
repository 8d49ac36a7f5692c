"""Streaming jobs that score user-submitted requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from moundwork.plans.model.forest import StrikeoutModel
from moundwork.plans.model.scoring import score
from moundwork.streaming.job import StreamJob


class RequestScoring(StreamJob):
    """Score each request with a saved model. Spark's file sink appends each prediction exactly once."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model = StrikeoutModel.load(spark, model_path)
        self._path = f"{folder}/answers"
        self._types = {
            "score_id": "bigint",
            "submitted_at": "timestamp_ntz",
            **dict.fromkeys(self.model.features, "double"),
            "defaulted_fields": "int",
            "predicted": "double",
        }

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        return (
            score(requests, self.model)
            .select(*self._types)
            .writeStream.format("parquet")
            .option("path", self._path)
        )

    def result(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self._types.items()
        )
        return self.spark.read.schema(schema).parquet(self._path)
