"""Hilbert curve indexing: orders grid cells so that every index range covers a compact region."""

from itertools import product

from footreach.functions.sql import clamp, double

CELL_SIZE_M = 1000.0
BITS = 16

# For each of the curve's four orientations and each quadrant (south-west, north-west, south-east,
# north-east): the quadrant's index on the curve, and the curve's orientation within it.
_QUADRANT_TRANSITIONS = (
    ((0, 1), (1, 0), (3, 3), (2, 0)),
    ((0, 0), (3, 2), (1, 1), (2, 1)),
    ((2, 2), (3, 1), (1, 2), (0, 3)),
    ((2, 3), (1, 3), (3, 0), (0, 2)),
)


def hilbert_columns(x: str, y: str, name: str) -> list[str]:
    """Return column expressions whose last, ``name``, is the Hilbert index of a point's grid cell.

    Each step descends four levels and yields the partial index followed by two orientation bits.
    """
    grid_offset = 1 << BITS - 1
    transitions = (
        _descend_levels(*key) for key in product(range(4), range(16), range(16))
    )
    transitions = (
        f"CAST(split('{','.join(map(str, transitions))}', ',') AS array<long>)"
    )
    columns = [
        f"int({clamp(f'floor({value} / {double(CELL_SIZE_M)}) + {grid_offset}', '0', f'{2 * grid_offset - 1}')})"
        f" AS {name}_{axis}"
        for value, axis in ((x, "column"), (y, "row"))
    ]
    state = "0L"
    for shift in reversed(range(0, BITS, 4)):
        column, row = (
            f"(shiftright({name}_{axis}, {shift}) & 15)" for axis in ("column", "row")
        )
        key = f"int({state} & 3) * 256 + {column} * 16 + {row}"
        columns.append(
            f"shiftright({state}, 2) * 1024 + {transitions}[{key}] AS {name}_{shift}"
        )
        state = f"{name}_{shift}"
    return [*columns, f"shiftright({state}, 2) AS {name}"]


def _descend_levels(orientation: int, column: int, row: int) -> int:
    index = 0
    for bit in reversed(range(4)):
        quadrant, orientation = _QUADRANT_TRANSITIONS[orientation][
            (column >> bit & 1) * 2 + (row >> bit & 1)
        ]
        index = 4 * index + quadrant
    return 4 * index + orientation
