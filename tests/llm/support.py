"""Test helpers and small DataFrames for the corpus operators. All text is synthetic."""

import os
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidelog.llm import jobs

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "id",
    "fingerprint",
    "host",
    "page",
    "node",
    "place",
    "_key_hash",
    "a.b",
]


def table(spark, rows, schema="doc_id long, text string") -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_extra_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add string columns for `CONFLICTING_COLUMN_NAMES` and `names`, each set to its own name."""
    return rows.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, *names]}
    )


def extra_columns_preserved(row) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def random_text(
    seed, num_words=80, syllables="ka lo mi ren tu sa vo ni del pra shu ost"
) -> str:
    rng, choices = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_reference_query(name: str, input_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.read_parquet(f"{input_dir}/{view}.parquet").create_view(view)
        return sorted(connection.sql(jobs.read_reference_sql(name)).fetchall())


def final_plan(rows: DataFrame) -> str:
    return (
        rows._jdf.queryExecution().executedPlan().toString().partition("== Initial")[0]
    )


def brute_force_components(ids, is_linked) -> dict:
    """Map each node ID to (lowest ID in its connected component, node degree)."""
    neighbors = {a: [b for b in ids if a != b and is_linked(a, b)] for a in ids}
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (component_ids[node], len(neighbors[node])) for node in ids}
