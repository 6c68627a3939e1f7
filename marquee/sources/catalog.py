"""The raw wide catalogue: one film per row, every column read as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import MISSING_TOKENS, missing_to_null

# The 23 columns of the scraped catalogue, bound by name.
CATALOG_COLUMNS = (
    "id", "title", "link", "year", "duration", "rating_mpa", "rating_imdb", "vote", "budget",
    "gross_world_wide", "gross_us_canada", "gross_opening_weekend", "director", "writer", "star",
    "genre", "country_origin", "filming_location", "production_company", "language",
    "win", "nomination", "oscar",
)


#: Rows of an exported CSV file.  A file whose texts may hold line breaks is read by one task.
CSV_ROWS = 200_000
#: Doubled quotes inside quoted fields, every blank kept, and line breaks inside quotes left as they are.
CSV_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Read the catalogue with every column as a string.

    CSV is read with a header, doubled-quote escapes and no type inference;
    ``multiline`` allows quoted newlines at the cost of one task per file.
    """
    if fmt == "csv":
        df = spark.read.options(**CSV_DIALECT, multiLine=multiline, inferSchema=False).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    present = set(df.columns)
    cols = [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in CATALOG_COLUMNS
    ]
    extra = [c for c in df.columns if c not in CATALOG_COLUMNS]
    return df.select(*cols, *extra)


def null_missing(raw: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Replace missing-value tokens by null in every catalogue column."""
    return raw.select(
        *[missing_to_null(c, tokens).alias(c) if c in CATALOG_COLUMNS else F.col(c) for c in raw.columns]
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export rows as CSV with a header; nested columns are written as JSON text.

    Every field is quoted, so commas, quotes, blanks and line breaks read back as they were.  Null and empty
    text are both written as an empty field.
    """
    out = df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() in ("array", "struct", "map")
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    out.write.mode(mode).options(**CSV_DIALECT, quoteAll=True, maxRecordsPerFile=CSV_ROWS).csv(path)
