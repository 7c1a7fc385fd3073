"""Lossless conversion between file formats."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from weirhouse.filesystem import FileSystem
from weirhouse.sources.formats import FORMATS
from weirhouse.sources.layout import rebalance_by


def convert(
    spark: SparkSession,
    source: str,
    source_format: str,
    target: str,
    target_format: str,
    schema: str | None = None,
    infer_schema: bool = False,
    strict: bool = True,
    append: bool = False,
    folders: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert files between csv, json, orc, parquet and avro, then read back and return the target.

    The source is read with an explicit ``schema``, or an inferred one if ``infer_schema`` is set; a ``strict`` read
    fails on a malformed record. The target is overwritten unless ``append`` is set. ``folders`` maps partition column
    names to their SQL expressions.
    """
    if (schema is None) != infer_schema:
        raise ValueError("Either declare a schema or ask for it to be inferred.")
    source_path, target_path = (
        FileSystem(spark, path).qualified(path) + "/" for path in (source, target)
    )
    if source_path.startswith(target_path):
        raise ValueError("The source must not lie in the target.")
    df = FORMATS[source_format].read(spark, source, schema, strict=strict)
    if folders:
        df = rebalance_by(
            df.withColumns(
                {name: expr(expression) for name, expression in folders.items()}
            ),
            *folders
        )
    output_format = FORMATS[target_format]
    output_format.write(
        df,
        target,
        mode="append" if append else "overwrite",
        partition_by=list(folders or ()),
    )
    return output_format.read(spark, target, df.schema, strict=True)
