"""Align arrays of cells to a fixed schema when each page or file has its own header."""

from collections.abc import Sequence

from lockstep.functions.sql import literals


def column_positions(header: str, columns: Sequence[str]) -> str:
    """Return the zero-based index of each column's first occurrence in the header array, or -1 if absent."""
    return f"transform(array({literals(columns)}), wanted -> int(array_position({header}, wanted)) - 1)"


def align_cells(cells: str, positions: str, columns: Sequence[str]) -> dict[str, str]:
    """Map each column to its cell using `column_positions`; null if empty, out of range or not in the header."""
    return {
        name: f"nullif(get({cells}, {positions}[{index}]), '')"
        for index, name in enumerate(columns)
    }
