"""Test that the text queries return the same rows as their SQL equivalents in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footreach.llm import queries, sql_definitions
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    INVALID_VECTORS,
    awkward_rows,
    clustered_vectors,
    generate_text,
    split_words,
)

SQL_BY_QUERY = {
    queries.similar_documents: sql_definitions.SHINGLE_COMPONENTS_SQL,
    queries.chat_perspectives: sql_definitions.ROTATED_DIALOGUES_SQL,
    queries.phrase_collocations: sql_definitions.COLLOCATIONS_SQL,
    queries.similar_embeddings: sql_definitions.COSINE_COMPONENTS_SQL,
}

COLUMNS_BY_TABLE = {
    "documents": ["doc_id", "text", "lang"],
    "conversations": ["conv_id", "turn", "role", "text"],
    "embeddings": ["vec_id", "embedding"],
}

# These conversation turns are synthetic test data.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "Zoë K", "Hello 🙂"),
    (1, 1, "Zoë K", "Hello 🙂"),
    (1, 1, None, "Who is there?"),
    (1, 2, "bo", None),
    (1, 600, "cy", "Late."),
    (1, None, "bo", "Unnumbered."),
    (2, -1, "system", "Alone."),
    (None, 0, "bo", "Lost."),
]


@pytest.fixture(scope="module")
def awkward_folder(tmp_path_factory):
    """Write edge-case tables, including a chain in which only adjacent texts are similar."""
    folder = tmp_path_factory.mktemp("texts")
    words = split_words(generate_text(50, 400))
    chain = [(900 - step, " ".join(words[12 * step :][:200])) for step in range(12)]
    texts = [
        (*row, "en" if i % 5 else None) for i, row in enumerate(awkward_rows() + chain)
    ]
    vectors = list(
        enumerate([*INVALID_VECTORS, [0.0] * 8, *clustered_vectors(300, 8).tolist()])
    )
    for table, rows in {
        "documents": texts,
        "conversations": TURNS,
        "embeddings": vectors,
    }.items():
        columns = [pa.array(column) for column in zip(*rows, strict=True)]
        pq.write_table(
            pa.table(columns, COLUMNS_BY_TABLE[table]), folder / f"{table}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("tables", ["awkward_folder", "sample_folder"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_definition(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in COLUMNS_BY_TABLE:
            connection.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        expected = connection.sql(SQL_BY_QUERY[query])
        actual = query(spark, folder)
        assert actual.columns == expected.columns
        assert_same_rows(collect_rows(actual), expected.fetchall())
