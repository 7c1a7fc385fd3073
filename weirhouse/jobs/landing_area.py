"""Reader for the ``landed_files`` table, which stores a landing area's small files, one per row."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from weirhouse.sources.files import WholeFiles
from weirhouse.sources.tables import read_table


def landed_files(spark: SparkSession, data_dir: str, folder: str) -> WholeFiles:
    """Return the files in ``folder``, with the same schema that ``read_whole_files`` returns for a real directory."""
    files = read_table(spark, data_dir, "landed_files")
    return files.filter(col("folder") == folder).select(
        "file_path", "landed_at", "file_text"
    )
