"""Model persistence: tables are stored as Parquet and constants as JSON."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from footfall.filesystem import FileSystem


def save_model(path: str, tables: Mapping[str, DataFrame], constants: dict) -> None:
    """Save a model to a new directory. Metadata is written last so a partial save cannot load."""
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    spark = next(iter(tables.values())).sparkSession
    metadata = json.dumps({"tables": list(tables), "constants": constants})
    FileSystem(spark, path).create_text(f"{path}/model.json", metadata)


def load_model(spark: SparkSession, path: str) -> tuple[dict[str, DataFrame], dict]:
    """Load the tables and constants written by `save_model`."""
    metadata = json.loads(FileSystem(spark, path).read_text(f"{path}/model.json"))
    tables = {name: spark.read.parquet(f"{path}/{name}") for name in metadata["tables"]}
    return tables, metadata["constants"]
