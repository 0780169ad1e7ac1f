"""Small synthetic corpora and helpers for the LLM operator tests."""

import random
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ne su ra té ño bü vi do pa".split()
FUNCTION_WORDS = "the of and to in is".split()

# Column names that operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row id n count node bytes key size_ _salt item text_hash odd.name".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic text that mixes pseudo-words with function words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with up to ``n_edits`` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = "".join(rng.choices(SYLLABLES, k=4))
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build (id, text) rows with duplicate texts and rows, shared passages, nulls and a very long text."""
    base_text = generate_text(1, 300)
    shared_passage = generate_text(2, 60)
    texts = [
        *(generate_text(seed, 5 * seed) for seed in range(10, 25)),
        *(edited(base_text, seed, seed % 4) for seed in range(12)),
        *(
            f"{generate_text(seed, 20)}\n{shared_passage}\n{generate_text(-seed - 100, 30)}"
            for seed in range(30, 40)
        ),
        *[
            None,
            None,
            "",
            " \t\r\n\x0b\x0c",
            "One",
            "two WORDS",
            "É é İ ß \x00 🙂",
            "?!",
        ],
        "a" * 350,
        "ha ha " * 90,
        f"{generate_text(3, 30_000)} {shared_passage} {generate_text(3, 400)}",
    ]
    rows = [(7 * index - 20, text) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[2],
        rows[2],
        (rows[3][0], generate_text(4, 80)),
        (None, base_text),
        (None, generate_text(5, 50)),
    ]


def make_df_with_extra_columns(
    spark, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(_make_arrow_table(rows, arrow_schema)).coalesce(3)
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_NAMES])


def assert_extra_columns_preserved(rows: Sequence) -> None:
    """Assert that every row retains the columns added by :func:`make_df_with_extra_columns`."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def to_multiset(rows, *columns: str) -> Counter:
    """Return the given columns of a DataFrame or collected rows as a multiset of tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(row[name] for name in columns) for row in rows)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def write_corpus(output_dir, documents=(), labels=(), pages=(), embeddings=()) -> str:
    """Write the operators' four input tables as Parquet and return the directory path."""
    long_type, string_type = pa.int64(), pa.string()
    document_fields = dict(
        doc_id=long_type,
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=long_type,
    )
    tables = {
        "documents": (documents, document_fields),
        "labels": (labels, dict(doc_id=long_type, quality=pa.int32())),
        "pages": (pages, dict(page_id=long_type, url=string_type, html=string_type)),
        "embeddings": (
            embeddings,
            dict(vec_id=long_type, embedding=pa.list_(pa.float32())),
        ),
    }
    for name, (rows, fields) in tables.items():
        pq.write_table(
            _make_arrow_table(rows, pa.schema(fields)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def brute_force_components(items: Sequence, are_linked: Callable) -> list[int]:
    """Label each item with the lowest index in its connected component."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and are_linked(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def min_ids_by_group(ids: Sequence, groups: Sequence[int]) -> list:
    """Return, for each item, the smallest non-null id in its group."""
    min_ids = {}
    for item_id, group in sorted(
        pair for pair in zip(ids, groups) if pair[0] is not None
    ):
        min_ids.setdefault(group, item_id)
    return [min_ids.get(group) for group in groups]


def _make_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
