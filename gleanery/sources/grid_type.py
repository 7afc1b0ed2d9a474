"""The grid type that all table parsers return: rows of cell strings, with null for empty cells."""

Grid = list[list[str | None]]
GRID_TYPE = "array<array<string>>"


def build_grid(rows: list[dict[int, str | None]]) -> Grid:
    """Build a grid from sparse rows keyed by column index. Each row ends at its last cell."""
    return [list(map(row.get, range(max(row, default=-1) + 1))) for row in rows]
