"""Small synthetic corpora and shared test helpers."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "name rank leader node spans copy member luck rate label weight features margin score verdict "
    "host path vector point cell page blocks deleted token_ids hash position x _least"
).split()

_SYLLABLES = {
    "aa": "the ing er an ou wh st".split(),
    "bb": "sch ein ung ü keit ge pf".split(),
    "cc": "ción os ra ñ que do ll".split(),
}


def prose(seed, words=60, lang="aa"):
    rng = random.Random(seed)
    generated_words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    return " ".join(generated_words).capitalize() + "."


def create_dataframe(spark, schema, rows):
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def documents(spark, rows):
    return create_dataframe(spark, DOCUMENT_SCHEMA, rows)


def documents_from_texts(spark, texts):
    return documents(spark, enumerate(texts))


def labels(spark, pairs):
    return create_dataframe(
        spark, pa.schema({"doc_id": pa.int64(), "label": pa.int32()}), pairs
    )


def add_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


EDGE_CASE_ROWS = [
    (1, None, "aa", "s1", 5),
    (2, "", "aa", "s1", 0),
    (3, " \t\n", None, None, None),
    (4, prose(4), "aa", "s1", 1),
    (4, prose(4), "aa", "s1", 1),
    (None, prose(5, lang="bb"), "bb", None, 1),
    (6, prose(6, 40_000, "bb"), "bb", "s2", 1),
    (7, "\ufeff😀 e\u0301\x00 漢字 ١٢٣", None, "s2", 1),
    (8, "a" * 30_000, "aa", "s2", 1),
    (None, None, None, None, None),
]


def edge_case_documents(spark):
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def to_sorted_tuples(rows):
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def brute_force_connected_components(num_nodes, is_linked):
    """Return the smallest node index in each node's component, given edges ``is_linked(i, j)``."""
    component_ids = [None] * num_nodes
    for start in range(num_nodes):
        queue = [start] if component_ids[start] is None else []
        for node in queue:
            component_ids[node] = start
            neighbours = [
                other
                for other in range(num_nodes)
                if component_ids[other] is None and is_linked(node, other)
            ]
            for other in neighbours:
                component_ids[other] = start
            queue += neighbours
    return component_ids


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
