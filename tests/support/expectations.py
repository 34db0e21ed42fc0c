"""Expected results of the built-in jobs for any data folder, defined by SQL, brute force or explicit bounds."""

from __future__ import annotations

import importlib
import math
import pkgutil
import statistics
from collections import Counter
from collections.abc import Mapping, Sequence

import duckdb
import numpy as np

from tests.support import brute_force
from zonetally import plans, streaming
from zonetally.geography import NOT_AVAILABLE

SQL_BY_NAME = {
    constant.removesuffix("_SQL").lower(): statement
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__)
    if module.name.endswith("_sql")
    for constant, statement in vars(
        importlib.import_module(f"{package.__name__}.{module.name}")
    ).items()
    if constant.endswith("_SQL")
}


def assert_overlay_pieces(
    pieces: Mapping[tuple, tuple[float, str]],
    land: set,
    zones: list,
    layers: Sequence[str],
) -> None:
    """Assert that the areas and WKT outlines, keyed by labels, match all overlay pieces of at least one square foot."""
    geometries = {
        labels: brute_force.parse_valid_multipolygon(wkt)
        for labels, (_, wkt) in pieces.items()
    }
    outlines = [
        ((None, labels), polygon)
        for labels, polygons in geometries.items()
        for polygon in polygons
    ]
    expected_areas, mismatched_area = Counter(), 0.0
    for names, area in brute_force.Covers([*zones, *outlines]).areas(land).items():
        labels = tuple(
            min((label for key, label in names if key == layer), default=NOT_AVAILABLE)
            for layer in layers
        )
        expected_areas[labels] += area
        mismatched_area += area * (
            {piece for key, piece in names if key is None} != {labels} & pieces.keys()
        )
    assert pieces.keys() == {
        labels for labels, area in expected_areas.items() if round(area, 7) >= 1
    }
    tolerance = 3e-6 * sum(
        math.dist(*edge)
        for _, rings in outlines
        for ring in rings
        for edge in zip(ring, ring[1:])
    )
    assert mismatched_area <= tolerance
    for labels, (area, _) in pieces.items():
        assert math.isclose(area, expected_areas[labels], rel_tol=1e-9, abs_tol=1e-6)
        assert abs(sum(map(brute_force.area, geometries[labels])) - area) <= tolerance
