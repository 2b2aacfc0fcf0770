"""Writing archive objects as files."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import run_dir
from ..shipping import ship_package
from ..storage import open_folder, write_file


def write_objects(objects: DataFrame, root: str) -> DataFrame:
    """Write the ``content`` of each object as a file at its ``object_key`` under ``root``.

    Returns object_key and size_bytes of all files written. Tasks write their files
    themselves; a task that runs again writes the same bytes again.
    """
    spark = objects.sparkSession
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(root)
        for batch in batches:
            sizes = []
            for key, content in zip(batch["object_key"], batch["content"], strict=True):
                data = content.as_py() or b""
                write_file(system, f"{folder}/{key}", data)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([batch["object_key"], pa.array(sizes, pa.int64())], ["object_key", "size_bytes"])

    schema = "object_key string, size_bytes bigint"
    written = run_dir(spark, "written-objects")
    objects.select("object_key", "content").mapInArrow(run, schema).write.parquet(written)
    return spark.read.schema(schema).parquet(written)
