"""Synthetic documents for the tests."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ranklake.llm.tables import SCHEMAS

# Column names that the operators use internally.
CLASHING_NAMES = (
    "block class doc draw edits id_key identity key kind n_hit part place position score shard start term text_key"
).split()


def generate_text(seed, n_words, syllables="ka ri to mu sen lo bé dra vin po".split()):
    """Generate sentences of synthetic words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    seps = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) + rng.choice(seps)
        for _ in range(n_words)
    )


def table(spark, rows, **types):
    """Build a multi-partition DataFrame with the given rows and types, plus extra columns to expose name collisions."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_NAMES if name not in types
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(extra_columns)


def documents(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_edge_case_documents():
    """Return rows with null/empty texts, null/negative/duplicate ids, exact duplicates and 1- to 4-byte characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, "?!"),
        (None, generate_text("no id", 30)),
        (None, None),
        (-5, generate_text("negative", 30)),
        (904, generate_text("twice", 30)),
        (904, generate_text("twice", 30)),
        (904, generate_text("same id", 30)),
        (905, "한국어 텍스트 😀😀 é \0   İSTANBUL <|endoftext|> it's\r\n\r\n  done "),
    ]


def read_sample_rows(corpus_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{corpus_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_same_rows(actual, expected):
    actual = Counter(map(repr, map(tuple, actual)))
    expected = Counter(map(repr, map(tuple, expected)))
    assert (actual - expected, expected - actual) == ({}, {})


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return re.split(
        "== Initial Plan ==", df._jdf.queryExecution().executedPlan().toString()
    )[0]


def run_sql(corpus_dir, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        return connection.sql(statement).fetchall()
