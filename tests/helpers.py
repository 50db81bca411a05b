"""Helpers for running jobs on a folder of input tables and comparing results."""

import inspect
import io
import itertools
import math
import re
from collections import defaultdict
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ranklake import samples
from ranklake.plans import all_jobs
from ranklake.sources.tables import SCHEMAS


class InputTables:
    """A folder of input tables and a cutoff appropriate for their date range."""

    def __init__(self, folder, cutoff):
        self.folder = folder
        self.cutoff = cutoff
        self.rows = cache(self._rows)

    def run(self, spark, name, **options):
        job = getattr(samples, name, None) or all_jobs()[name]
        if "cutoff" in inspect.signature(job).parameters:
            options.setdefault("cutoff", self.cutoff)
        return job(spark, self.folder, **options)

    def where(self, folder, **conditions):
        """Copy all tables to ``folder``, filtering each named table by its SQL condition."""
        folder.mkdir()
        for name in SCHEMAS:
            pq.write_table(
                self.sql(f"FROM {name} WHERE {conditions.get(name, True)}"),
                folder / f"{name}.parquet",
            )
        return InputTables(str(folder), self.cutoff)

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
                )
            return connection.sql(statement).to_arrow_table()

    def _rows(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples, resolving ``schema`` as in :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def evaluate(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, enumerate(values), f"place int, value {data_type}").select(
        "place", function(F.col("value"))
    )
    return [result for _, result in sorted(as_tuples(df))]


@contextmanager
def stopped_at(owner, name, call=1):
    """Inject a failure before the given call number of a function or method, and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_once(*args, **kwargs):
        if next(call_counter) == call:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, fail_once), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def fail_first_task_attempt(df):
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted its rows."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    return df.mapInArrow(emit_then_fail, df.schema)


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the formatted physical plan of every query run in the block."""

    def get_store_and_last_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        latest = store.executionsList(max(store.executionsCount() - 1, 0), 1)
        return store, latest.head().executionId() if latest.nonEmpty() else -1

    plans, (_, id_before) = [], get_store_and_last_id()
    yield plans
    store, id_after = get_store_and_last_id()
    executions = (
        store.execution(execution_id)
        for execution_id in range(id_before + 1, id_after + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def count_shuffles_with_column(column, plans):
    """Count the shuffles whose input includes the named column, deduplicated within each plan."""
    shuffles = (
        re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*), \[plan_id", plan
        )
        for plan in plans
    )
    return sum(
        bool(re.search(rf"\b{column}#", inputs))
        for matches in shuffles
        for inputs, _ in set(matches)
    )


def as_tuples(result):
    """Return the rows of a DataFrame or an Arrow table as plain tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(result, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted(as_tuples(result), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for row, exp_row in zip(actual, expected):
        assert len(row) == len(exp_row) and all(
            map(values_match, row, exp_row)
        ), f"{row} instead of {exp_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def make_parquet_bytes(columns, **options):
    """Serialise the given columns to Parquet and return the bytes."""
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, **options)
    return buffer.getvalue()


def read_file_tree(folder):
    """Read a folder recursively into a mapping of relative path to file bytes."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def write_file_tree(folder, files):
    """Write files given in the format of :func:`read_file_tree` and return the folder path as a string."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_parquet_rows(folder, *columns):
    """Read the given columns of a Parquet table without Spark and return sorted tuples."""
    return sorted(as_tuples(pq.read_table(folder, columns=list(columns))), key=repr)


def make_item_html(
    rank="1", name="햅쌀 10kg", original_price="39,900", sale_price="29,900"
):
    """Build one list item in the shop's markup. Pass None to omit a field's element."""

    def render_price(kind, text):
        element = f'<div class="box__price-{kind}"><span class="text text__value">{text}</span></div>'
        return "" if text is None else element

    rank_element = "" if rank is None else f"<span>{rank}</span>"
    name_element = "" if name is None else f"<p>{name}</p>"
    prices = render_price("original", original_price) + render_price(
        "seller", sale_price
    )
    return f'<li><a href="/item"><div>{rank_element}<img src="a.jpg"></div><div>{name_element}{prices}</div></a></li>'


def make_page_html(*items):
    """Build a page in the shop's markup, with a menu before the item list."""
    menu = "<div><ul><li>menu</li></ul></div>"
    return f'<html><body><div id="container">{menu}<div><ul>{"".join(items)}</ul></div></div>'
