"""Uploaded CSV files that arrive as one row per line, each with a header of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.contract import FEATURES, ID_COLUMN, RAW_CUSTOMER_SCHEMA

# A quoted field with "" for each quote inside, or text up to the next comma.
_FIELD = r'"(?:[^"]|"")*+"|(?!")[^,]*+'


def csv_fields(line: str) -> Column:
    """Fields of one CSV record, null for empty ones; the whole is null if a quote stays open."""
    whole = F.col(line).rlike(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z")
    found = F.regexp_extract_all(F.concat(F.lit(","), F.col(line)), F.lit(f",({_FIELD})"), F.lit(1))
    inner = F.transform(found, lambda x: F.when(x.startswith('"'), F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))
    return F.when(whole, F.transform(inner, lambda x: F.nullif(x, F.lit(""))))


def uploaded_customers(lines: DataFrame) -> DataFrame:
    """One row for each record of each upload (upload_id, line_no, line_text), whatever its columns.

    Line 1 is the header; of columns with equal names the first counts. Blank lines are no records.
    Returns the raw customer columns (null where missing), `absent` (features that the file
    lacks), `usable` (false for a record with an open quote or more fields than the header, or
    without a header), the record's text padded to the header's width as `record`, and `header`.
    """
    header = lines.where((F.col("line_no") == 1) & F.col("line_text").rlike(r"\S"))
    header = header.select("upload_id", F.col("line_text").alias("header"), csv_fields("line_text").alias("__names"))
    rows = lines.where((F.col("line_no") > 1) & F.col("line_text").rlike(r"\S")).withColumn("__fields", csv_fields("line_text"))
    rows = rows.join(header, "upload_id", "left")

    def value(column: str) -> Column:
        place = F.array_position("__names", F.lit(column)).cast("int")
        return F.when(place > 0, F.try_element_at("__fields", F.greatest(place, F.lit(1))))

    missing = F.size("__names") - F.size("__fields")
    columns = [f for f in RAW_CUSTOMER_SCHEMA.fields if f.name in {ID_COLUMN, *FEATURES}]
    return rows.select(
        "upload_id",
        "line_no",
        *[value(f.name).try_cast(f.dataType).alias(f.name) for f in columns],
        F.filter(F.array(*map(F.lit, FEATURES)), lambda c: ~F.array_contains("__names", c)).alias("absent"),
        F.coalesce(F.col("__fields").isNotNull() & F.col("__names").isNotNull() & (missing >= 0), F.lit(False)).alias("usable"),
        F.concat("line_text", F.repeat(F.lit(","), F.coalesce(F.greatest(missing, F.lit(0)), F.lit(0)))).alias("record"),
        "header",
    )
