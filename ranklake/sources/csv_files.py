"""Strict parsing of CSV files with per-file headers, using Spark expressions.

Spark's CSV source applies one schema to all files, matches columns by position and tolerates malformed
quoting. Here validation, parsing and type inference run per file, within its row and without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.functions.documents import BYTE_ORDER_MARK
from ranklake.operators.distribution import compute_once
from ranklake.operators.per_row import map_rows
from ranklake.workspace import materialize

# Field values treated as missing; these match the pandas defaults.
MISSING_MARKERS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# RFC 4180. Possessive quantifiers keep matching linear in time and avoid stack growth.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_VALID_QUOTING_PATTERN = rf"\A(?:{_FIELD_PATTERN}(?:,|\r?\n))*+{_FIELD_PATTERN}\z"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'
_FIELD_TEXT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'

# Cell patterns for type inference, narrowest type first.
_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]{1,18}\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "boolean": r"\A(?i:true|false)\z",
}

STATUSES = (
    "no_content",
    "not_utf8",
    "no_header",
    "bad_quoting",
    "repeated_column",
    "too_many_fields",
    "ok",
)


def null_if_missing(field: Column) -> Column:
    """Return the field, or null if it is in ``MISSING_MARKERS``."""
    return F.when(~field.isin(*MISSING_MARKERS), field)


def parse_csv(files: DataFrame) -> DataFrame:
    """Parse each file's ``content``, adding a ``status`` and result columns that are null unless it is ``ok``.

    The status is the first of ``STATUSES`` that applies. ``header`` lists the column names and
    ``records`` the fields of each record, untrimmed and with missing markers as null. ``has_bom``,
    ``column_count``, ``record_count``, ``short_records`` and ``missing_cells`` summarize the file.
    """
    text = F.col("content").cast("string")
    body = F.col("_body")
    lines = F.col("_lines")
    header = F.col("header")
    records = F.col("records")
    content_error = (
        F.when(F.isnull("content"), "no_content")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(body.rlike(r"\A(?:\r?\n)*+\z"), "no_header")
        .when(~body.rlike(_VALID_QUOTING_PATTERN), "bad_quoting")
    )
    structure_status = (
        F.when(F.size(F.array_distinct(header)) < F.size(header), "repeated_column")
        .when(
            F.exists(records, lambda record: F.size(record) > F.size(header)),
            "too_many_fields",
        )
        .otherwise("ok")
    )
    parsed = (
        files.withColumn("has_bom", text.startswith(BYTE_ORDER_MARK))
        .withColumn(
            "_body", F.when(F.col("has_bom"), F.substr(text, F.lit(2))).otherwise(text)
        )
        .withColumn("status", content_error)
        .withColumn(
            "_lines",
            F.when(
                F.isnull("status"),
                F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 0),
            ),
        )
        .withColumn("header", _fields(F.get(lines, 0)))
        .withColumn(
            "records",
            F.transform(
                F.slice(lines, 2, F.size(lines)),
                lambda line: F.transform(_fields(line), null_if_missing),
            ),
        )
    )
    validated = compute_once(
        parsed,
        status=F.coalesce("status", structure_status),
        header=header,
        records=records,
    )
    column_count = F.size(header)
    summary = {
        "has_bom": F.col("has_bom"),
        "header": header,
        "records": records,
        "column_count": column_count,
        "record_count": F.size(records).cast("long"),
        "short_records": F.size(
            F.filter(records, lambda record: F.size(record) < column_count)
        ).cast("long"),
        "missing_cells": F.size(records).cast("long") * column_count
        - F.size(F.array_compact(F.flatten(records))),
    }
    result_columns = {
        name: F.when(F.col("status") == "ok", value) for name, value in summary.items()
    }
    return validated.drop("_body", "_lines").withColumns(result_columns)


def explode_records(
    parsed: DataFrame, keep_columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per record with its ``record_no`` and ``fields``, resolved by header name and null if absent."""
    field_indices = F.array(
        *(F.array_position("header", field).cast("int") - 1 for field in fields)
    )
    return (
        parsed.withColumn("_places", field_indices)
        .select(
            *keep_columns,
            "_places",
            F.posexplode("records").alias("record_no", "_record"),
        )
        .select(
            *keep_columns,
            "record_no",
            *(
                F.get("_record", F.col("_places")[index]).alias(field)
                for index, field in enumerate(fields)
            ),
        )
    )


def untyped_columns() -> Column:
    """Return a parsed file's columns as structs of ``name`` and ``cells``. Empty names become ``Unnamed: <index>``."""

    def build_column(header_field: Column, index: Column) -> Column:
        name = F.when(
            header_field == "", F.concat(F.lit("Unnamed: "), index)
        ).otherwise(header_field)
        return F.struct(
            name.alias("name"),
            F.transform("records", lambda record: F.get(record, index)).alias("cells"),
        )

    return F.transform("header", build_column)


def compatible_type_mask(column: Column, text_columns: Sequence[str] = ()) -> Column:
    """Return a bitmask of the non-string types compatible with every cell in a column, or 0 for ``text_columns``."""

    def is_compatible(data_type: str, pattern: str) -> Column:
        return F.forall(
            column["cells"],
            lambda cell: F.coalesce(cell.rlike(pattern), F.lit(data_type != "bigint")),
        )

    bits = (
        F.when(is_compatible(*rule), 1 << index).otherwise(0)
        for index, rule in enumerate(_TYPE_PATTERNS.items())
    )
    return F.when(column["name"].isin(*text_columns), 0).otherwise(sum(bits))


def narrowest_type(type_mask: Column) -> Column:
    """Return the first of bigint (no nulls), double or boolean set in a :func:`compatible_type_mask`, else string."""
    candidates = (
        F.when(F.getbit(type_mask, F.lit(index)) == 1, name)
        for index, name in enumerate(_TYPE_PATTERNS)
    )
    return F.coalesce(*candidates, F.lit("string"))


def typed_columns(text_columns: Sequence[str] = ()) -> Column:
    """Return a parsed file's :func:`untyped_columns`, each with a ``data_type`` inferred by :func:`narrowest_type`."""
    with_masks = F.transform(
        untyped_columns(),
        lambda column: column.withField(
            "data_type", compatible_type_mask(column, text_columns)
        ),
    )
    return F.transform(
        with_masks,
        lambda column: column.withField(
            "data_type", narrowest_type(column["data_type"])
        ),
    )


def csv_to_dataframe(file_df: DataFrame, text_columns: Sequence[str] = ()) -> DataFrame:
    """Parse the ``content`` of a single CSV file into a DataFrame with the file's columns and inferred types."""
    parsed = materialize(parse_csv(file_df).select("status", "header", "records"))
    inferred_schema = F.transform(
        typed_columns(text_columns), lambda column: column.dropFields("cells")
    )
    rows = parsed.select("status", inferred_schema.alias("columns")).head(2)
    if [row.status for row in rows] != ["ok"]:
        raise ValueError(
            f"Expected one readable CSV file, but found {[row.status for row in rows]}."
        )
    cast_columns = (
        F.get("record", index).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(rows[0].columns)
    )
    return parsed.select(F.explode("records").alias("record")).select(*cast_columns)


def transcode_to_utf8(files: DataFrame, fallback_encoding: str) -> DataFrame:
    """Transcode non-UTF-8 ``content`` from ``fallback_encoding`` to UTF-8, and record each file's source ``encoding``.

    Content that is invalid in both encodings is left unchanged, with a null encoding.
    """

    def transcode(content: bytes | None) -> dict:
        for encoding in ("utf-8", fallback_encoding) if content is not None else ():
            try:
                return {
                    "content": content.decode(encoding).encode(),
                    "encoding": encoding,
                }
            except UnicodeDecodeError:
                continue
        return {"content": content}

    return map_rows(
        files,
        transcode,
        ["content"],
        "content binary, encoding string",
        drop=["content"],
    )


def _fields(line: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_TEXT_PATTERN), 1
    )
    return F.transform(fields, lambda field: F.replace(field, F.lit('""'), F.lit('"')))
