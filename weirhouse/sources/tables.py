"""Batch and streaming readers for named Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.filesystem import FileSystem

BATCH_SIZE_CONFIG_KEY = "spark.weirhouse.stream.bytesPerBatch"


def get_file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return common file stream options. ``BATCH_SIZE_CONFIG_KEY`` splits a backlog into separate micro-batches."""
    # By default Spark silently skips files over a week older than the newest one, which late-arriving copies often are.
    options = {"maxFileAge": "36500d"}
    if batch_size := spark.conf.get(BATCH_SIZE_CONFIG_KEY, None):
        options["maxBytesPerTrigger"] = batch_size
    return options


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored in the file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a file stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet")


def stream_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory as a stream, inferring the schema from the existing data."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema).options(
        **get_file_stream_options(spark)
    )
    if FileSystem(spark, path).is_folder(path):
        return reader.parquet(path)
    # File streams accept a directory or glob but not a single file, so express the file name as a glob.
    folder, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{file_name}}}")
