"""Schema-on-read for semi-structured staff records: store them as variants and extract typed fields by JSON path."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, posexplode, split

from weirhouse.functions.parsing import parse_as
from weirhouse.operators.json_decoding import (
    decode_variant,
    is_json_object,
    get_variant_value,
)
from weirhouse.sources.files import WholeFiles
from weirhouse.sources.formats import PARQUET

_TEXT_FIELDS = ("first_name", "last_name", "gender", "city")


def parse_staff_documents(files: WholeFiles) -> DataFrame:
    """Parse each line into a variant ``document`` column, dropping lines that are not JSON objects."""
    lines = files.select("file_path", explode(split("file_text", "\n")).alias("line"))
    return (
        decode_variant(lines, "line", "document")
        .filter(is_json_object(col("document")))
        .drop("line")
    )


def spoken_languages(raw_df: DataFrame) -> DataFrame:
    """Return one row per staff member and spoken language. Salaries may be numbers or numeric strings."""
    document = col("document")
    salary_from_string = parse_as(
        get_variant_value(document, "$.job.salary", "string"), "double"
    )
    staff = raw_df.select(
        get_variant_value(document, "$.id", "bigint").alias("id"),
        *(
            get_variant_value(document, f"$.{name}", "string").alias(name)
            for name in _TEXT_FIELDS
        ),
        get_variant_value(document, "$.job.title", "string").alias("job_title"),
        coalesce(
            get_variant_value(document, "$.job.salary", "double"), salary_from_string
        ).alias("salary"),
        get_variant_value(document, "$.prev_company[0]", "string").alias(
            "prev_company"
        ),
        get_variant_value(
            document,
            "$.spoken_languages",
            "array<struct<language: string, level: string>>",
        ).alias("spoken"),
    )
    exploded_df = staff.select("*", posexplode("spoken").alias("language_no", "entry"))
    return exploded_df.select("*", "entry.*").drop("spoken", "entry")


def load_staff(files: WholeFiles, folder: str) -> DataFrame:
    """Write the staff JSON documents to a raw table, then build and return the languages table."""
    raw_df = PARQUET.store(parse_staff_documents(files), f"{folder}/raw")
    return PARQUET.store(spoken_languages(raw_df), f"{folder}/languages")
