"""Test token shards: binary format, random access, round trips and failed write attempts."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from footreach.llm import queries
from footreach.llm.plane_files import ShardLayout, ShardReader, ShardWriter
from footreach.llm.texts import Ragged
from footreach.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpus import awkward_rows, documents, generate_text, sort_rows
from tests.llm.test_bpe import library_ids, pack_token_ids

TOKENIZER = queries.BYTE_TOKENIZER


def shard_bytes(rows, layout):
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, layout)
    for doc_id, row in enumerate(rows):
        writer.add(pa.array([doc_id]), Ragged.from_rows([row], "<u4"))
    writer.finish()
    return sink.getvalue().to_pybytes()


def leading_frames(data, count):
    for _ in range(count):
        decompressor = zstandard.ZstdDecompressor().decompressobj()
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_ids_are_stored_as_byte_planes_or_bit_planes():
    byte_shard = shard_bytes([[0x0102, 0x0304, 0x0506]], ShardLayout(block_ids=2))
    assert list(leading_frames(byte_shard, 4)) == [
        b"\x02\x04",
        b"\x01\x03",
        b"\x06",
        b"\x05",
    ]
    bit_shard = shard_bytes([[1, 2, 3, 0, 0, 0, 0, 0, 3]], ShardLayout(plane_bits=1))
    assert list(leading_frames(bit_shard, 2)) == [bytes([0b101, 1]), bytes([0b110, 1])]


@settings(deadline=None)
@given(
    rows=st.lists(
        st.lists(st.integers(0, 2**32 - 1) | st.just(0), max_size=30), max_size=6
    ),
    layout=st.builds(ShardLayout, st.integers(1, 20), st.sampled_from([1, 8])),
    start=st.integers(0, 60),
    length=st.integers(0, 60),
)
def test_ids_round_trip_in_full_and_range_reads(rows, layout, start, length):
    reader = ShardReader(pa.BufferReader(shard_bytes(rows, layout)))
    assert [
        row.tolist() for *_, ids in reader.documents() for row in ids.rows()
    ] == rows
    assert (
        reader.ids(start, start + length).tolist()
        == sum(rows, [])[start : start + length]
    )


def test_corruption_is_detected_and_isolated_to_its_block():
    # The file is corrupted on purpose.
    data = bytearray(shard_bytes([list(range(1000, 1200))], ShardLayout(block_ids=100)))
    with pytest.raises(ValueError, match="finished"):
        ShardReader(pa.BufferReader(data[:-1]))
    data[40] ^= 1
    reader = ShardReader(pa.BufferReader(data))
    assert reader.ids(100, 200).tolist() == list(range(1100, 1200))
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)


@pytest.mark.parametrize(
    "layout", [ShardLayout(), ShardLayout(block_ids=1001, plane_bits=1)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, layout):
    rows = awkward_rows()
    write_token_shards(documents(spark, rows), str(tmp_path), TOKENIZER, 9, layout)
    actual = read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(
        (doc_id, pack_token_ids([*library_ids(TOKENIZER, text), 9]))
        for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_ids]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]


def test_full_shards_roll_over_and_orphan_files_are_ignored(spark, tmp_path):
    text = generate_text(1) * 2800
    docs = spark.range(10).selectExpr(
        "id AS doc_id", f"repeat('{generate_text(1)}', 2800) AS text"
    )
    manifest = write_token_shards(
        docs, str(tmp_path), TOKENIZER, shard_ids=1000
    ).collect()
    assert [row.n_docs for row in manifest] == [1] * 10

    shutil.copy(
        tmp_path / "shards" / manifest[0].file, tmp_path / "shards" / "lost-attempt.ids"
    )
    actual = read_token_shards(spark, str(tmp_path)).select("doc_id", "start").collect()
    n_tokens = len(library_ids(TOKENIZER, text)) + 1
    assert sorted(actual) == [(doc_id, doc_id * n_tokens) for doc_id in range(10)]
    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(tmp_path), TOKENIZER)


def test_empty_table(spark, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), TOKENIZER).count() == 0
    )
    assert read_token_shards(spark, str(tmp_path)).count() == 0


def test_query_matches_reference(spark, sample_folder, sample_rows):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = [*library_ids(TOKENIZER, text), 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert sorted(queries.token_shards(spark, sample_folder).collect()) == expected


def test_output_path_inaccessible_to_tasks_fails_before_reading_input(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.ids.link./data", tmp_path.as_uri()
    )
    unreadable_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(raise_error('read')) AS text"
    )
    with pytest.raises(OSError, match="tasks cannot open viewfs://ids/data/out"):
        write_token_shards(unreadable_df, "viewfs://ids/data/out", TOKENIZER)
