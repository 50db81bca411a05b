"""Serialize arrays of listing records to complete export documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ranklake.functions import ColumnOrName
from ranklake.functions.listing import LISTING_FIELDS

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def csv_document(records: ColumnOrName) -> Column:
    """Serialize records to CSV with a header, an unnamed zero-based index and a BOM so spreadsheets detect UTF-8."""

    def format_row(record: Column, index: Column) -> Column:
        fields = (_escape_csv_field(record[field]) for field in LISTING_FIELDS)
        return F.concat(F.concat_ws(",", index, *fields), F.lit("\n"))

    header = f"{BYTE_ORDER_MARK},{','.join(LISTING_FIELDS)}\n"
    return F.concat(F.lit(header), F.array_join(F.transform(records, format_row), ""))


def json_document(records: ColumnOrName) -> Column:
    """Serialize records to a pretty-printed JSON array, keeping null fields and leaving Hangul unescaped."""
    return F.to_json(records, {"pretty": "true", "ignoreNullFields": "false"})


def _escape_csv_field(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[,"\r\n]'), quoted).otherwise(
        F.coalesce(value, F.lit(""))
    )
