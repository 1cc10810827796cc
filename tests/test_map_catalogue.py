"""Tests for cropping directly from PBF extracts. The extracts are synthetic; one is corrupt."""

import json

import pytest
from footreach.sources.map_catalogue import open_catalogue
from footreach.sources.map_files import read_map_files
from footreach.sources.task_files import list_files
from tests import file_builders as build

PATH_TAGS = {"highway": "path"}
TOWNS = range(10, 30)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write extracts with a node block and a way block per town, plus cross-town references."""
    nodes = (
        [(10 * town + n, town, 50 + n / 100, {}) for n in range(3)] for town in TOWNS
    )
    blocks = [build.build_pbf_block(town_nodes) for town_nodes in nodes]
    blocks += [
        build.build_pbf_block(ways=[(town, [10 * town, 10 * town + 1], PATH_TAGS)])
        for town in TOWNS
    ]
    blocks += [
        build.build_pbf_block(ways=[(1, [100, 290, 7], PATH_TAGS)]),
        build.build_pbf_block(relations=[(1, [("node", 290, "")], {})]),
        build.build_pbf_block(
            relations=[(2, [("relation", 1, ""), ("way", 20, "")], PATH_TAGS)]
        ),
        build.build_pbf_block(relations=[(3, [("way", 20, "")], PATH_TAGS)]),
    ]
    contents = {
        "0 damaged": build.build_pbf_block([(100, 0, 0, {})]) + b"\0",
        "a": build.build_pbf_block([(110, 5, 5, {}), (111, 5, 5, {})]),
        "b": b"".join(blocks),
        "c": build.build_pbf_block([(120, 10, 50, {}), (7, 60, 60, {})]),
    }
    folder = tmp_path_factory.mktemp("extracts")
    for name, content in contents.items():
        (folder / f"{name}.pbf").write_bytes(build.build_pbf_header() + content)
    return folder


def test_catalogue_is_rebuilt_when_files_change(spark, folder, tmp_path):
    for pattern, expected_blocks in (("a", 1), ("[ac]", 2)):
        files = list_files(spark, f"{folder}/{pattern}.pbf")
        assert open_catalogue(files, str(tmp_path)).blocks.count() == expected_blocks
