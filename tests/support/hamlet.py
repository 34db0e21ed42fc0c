"""The hamlet dataset: small synthetic versions of all input tables, in which nearly every row is an edge case.

Blocks B01 to B18 are 100-foot squares, six per row. B01 to B15 each exercise one allocation rule.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.plain_files import build_dbase_file, build_estimates_file
from tests.support.rows import to_arrow_table
from zonetally.sources.tables import MEASURES, SCHEMAS

YEARS = range(2010, 2018)
OUTSIDE = "Not Available"
SPECIAL_CHARS_LABEL = ' Ñew "Town", a\\b\n%2F'

# Per block: household population, GQ population, housing units, and (zone, units per building) for each parcel.
BLOCKS = {
    "B01": (100, 0, 40, [("A", [10]), ("A", [30])]),
    "B02": (200, 30, 80, [("A", [20, 10]), ("B", [10])]),
    "B03": (100, 0, 3, [("A", [1]), ("B", [1]), ("C", [1])]),
    "B04": (160, 0, 16, [("A", [1]), ("B", [15])]),
    "B05": (50, 7, 20, []),
    "B06": (40, 5, 10, []),
    "B07": (30, 4, 12, [("A", [0])]),
    "B08": (20, 0, 8, [("A", [0]), ("B", [])]),
    "B09": (10, 0, 4, [("A", [0]), (None, [0])]),
    "B10": (10, 0, 4, [("A", [0]), (None, [0])]),
    "B11": (60, 0, 10, [("A", [5, None]), ("B", [5])]),
    "B12": (0, 25, 0, [("A", [1]), ("B", [1])]),
    "B13": (9, 0, 0, [("A", [2])]),
    "B14": (80, 0, 10, [("A", [6]), (None, [2])]),
    "B15": (12, 0, 5, [("A", [0]), ("B", [0])]),
    "B16": (
        80.00004,
        3,
        80,
        [(None, [1]), (OUTSIDE, [39]), (SPECIAL_CHARS_LABEL, [39]), ("", [1])],
    ),
    "B17": (None, None, 5, [("A", [1]), ("a", [3])]),
    "B18": (7, 0, 3, []),
}
LOOKUP_ZONES = {
    "no_parcel": {"B05": "A", "B06": None, "B01": "C"},
    "undeveloped": {"B08": "B", "B09": "A", "B10": None, "B15": "C", "B02": "A"},
}
PICKS = [
    ("B02", "B", 1),
    ("B02", "B", 1),
    ("B02", "A", 0),
    ("B12", "b", 1),
    ("B16", SPECIAL_CHARS_LABEL, 1),
    ("B16", "", 1),
]

START = datetime(2015, 1, 31, 23, 30)


def rings(*outlines: list[tuple[float, float]]) -> list:
    """Convert open outlines to the closed ``rings`` of one polygon."""
    return [
        [{"x": float(x), "y": float(y)} for x, y in [*outline, outline[0]]]
        for outline in outlines
    ]


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north)]


def labels(zone: str | None, county: str | None = "K") -> tuple:
    """Return values for the six label columns, using the same zone in every geography."""
    return county, zone, zone, zone, zone, 1.0


def hamlet() -> dict[str, list[tuple]]:
    """Build the rows of every input table, keyed by table name."""
    tables = {name: [] for name in SCHEMAS}
    parcel_ids, building_ids = count(1), count(1)
    for index, (block, (hhp, gq, hu, parcels)) in enumerate(BLOCKS.items()):
        west, south = index % 6 * 100, index // 6 * 100
        measures = [None if hhp is None else hhp + gq, hhp, gq, hu, hu / 2]
        estimates = [
            value and value * (1 + (year - 2010) / 8)
            for year in YEARS
            for value in measures
        ]
        tables["block_estimates"].append(
            (block, "07", f"00{index % 2}", f"0{index // 6}", block, "K", *estimates)
        )
        tables["aoi_blocks"].append((block,))
        tables["block_shapes"].append(
            (block, rings(box(west, south, west + 100, south + 100)))
        )
        for parcel_index, (zone, units) in enumerate(parcels):
            parcel_id = next(parcel_ids)
            tables["parcels"].append((parcel_id, block, *labels(zone), 1))
            tables["parcel_points"].append(
                (
                    1000 + parcel_id,
                    west + 25.0 * parcel_index,
                    south + 30.0 * parcel_index,
                )
            )
            for parent_id in (parcel_id, 1000 + parcel_id):
                for n_units in units:
                    kind = "multifamily" if n_units and n_units > 2 else "single_family"
                    tables["buildings"].append(
                        (
                            next(building_ids),
                            parent_id,
                            n_units,
                            kind,
                            900 * (n_units or 0),
                            2,
                            0,
                        )
                    )
    for worklist, zones in LOOKUP_ZONES.items():
        tables["centroid_lookups"] += [
            (block, worklist, *labels(zone)) for block, zone in zones.items()
        ] * 2
    for block, zone, gq_flag in PICKS:
        tables["gq_picks"] += [
            (block, mode, "K", zone, "1", gq_flag, START) for mode in range(1, 7)
        ]
    for name, rows in _unmatched_rows().items():
        tables[name] += rows
    return tables


def write_tables(tables: dict[str, list[tuple]], data_dir: Path) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    measures_ddl = "".join(
        f", {measure}{year} double" for year in YEARS for measure in MEASURES
    )
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = to_arrow_table(
            schema + measures_ddl * (name == "block_estimates"), tables.get(name, [])
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _unmatched_rows() -> dict[str, list[tuple]]:
    def day(offset: float) -> datetime:
        return START + timedelta(days=offset)

    def build_aoi_file(
        *blocks: str, field: str = "GeoID10", deleted: tuple[int, ...] = ()
    ) -> bytes:
        return build_dbase_file(
            [("OID", "N", 2), (field, "C", 6)],
            [("1", block) for block in blocks],
            deleted=deleted,
        )

    parcel_fields = [
        ("Parcel_ID", "N", 9),
        ("GEOID10", "C", 5),
        ("juris", "C", 9),
        ("CityID", "N", 8),
        ("Ward", "N", 6),
    ]
    parcel_file = build_dbase_file(
        parcel_fields,
        [
            ("1", "B05", "€ire", "12.000", "3"),
            ("1", "B18", "Öst", "****", "2.50"),
            ("", "B01", "", "", ""),
            ("2", "B02", "B", "1", "4"),
        ],
        "windows-1252",
        deleted=[4],
    )
    block_field = ("GEOID10", "C", 3)
    centroid_file = build_dbase_file(
        [block_field, ("JURIS", "C", 2), ("code", "C", 2)],
        [("B05", "A", ""), ("", "A", "B")],
    )
    pick_file = build_dbase_file(
        [block_field, ("bSecField", "C", 1), ("gqyes", "N", 4)],
        [("B02", "B", "1.00"), ("B02", "A", "")],
    )
    building_file = (
        b"\xef\xbb\xbfparcel_id,remarks,building_id,residential_units,building_type\r\n"
        b'1,"a,\n""b""",7, 3 ,NA\n\n1,5" pipe,8,2.5,shed\n1,,9\n'
    )
    first_revision = build_estimates_file(
        [2017, 2018],
        [
            ["B03", *[0] * 5, 1, "1e1", 2, 3, "NA"],
            ["B99", *[4] * 10],
            ["", *[1] * 10],
            ["B01", 1],
        ],
    )
    second_revision = build_estimates_file(
        [2017],
        [
            ["B13", 9, " 9.5 ", "*", 2, 1],
            ["B13", 9, 8, "1,204", 3, ""],
            ["B99", 5, "NA", 0, 0, 0],
        ],
    )
    return {
        "buildings": [
            (900, None, 3),
            (901, 4242, None, "group_quarters"),
            (902, 90, 1),
            (902, 90, 1),
        ],
        "parcels": [
            (90, None, *labels("A"), None),
            *[(90, "B77", *labels("A ", None), 0)] * 2,
        ],
        "aoi_blocks": [("B01",), ("B88",)],
        "parcel_points": [
            (2000, None, 5.0),
            (2001, -0.0, 0.0),
            (2002, 600.0, 50.0),
            (2003, 1e12, -1e12),
        ],
        "block_shapes": [
            ("B01", rings(box(0, 0, 100, 100))),
            ("B18", rings(box(700, 0, 750, 20))),
            ("B88", None),
        ],
        "zone_shapes": [
            (1, "county", "K", rings(box(0, 0, 600, 300))),
            (2, "city", "A", rings(box(0, 0, 330, 300), box(90, 90, 210, 210))),
            (3, "city", SPECIAL_CHARS_LABEL, rings([(300, 0), (600, 300), (300, 300)])),
            (4, "city", "A", rings(box(20, 20, 340, 60)[::-1])),
            (5, "city", None, rings(box(0, 0, 600, 300))),
            (6, "city_proposed", "A", rings(box(0, 0, 425, 300))),
            (7, "transit", "bus", rings([(0, -5), (600, 290), (600, 300), (0, 5)])),
            (8, "center", "Core", rings(box(100, 0, 200, 100))),
            (9, "park", "Far", rings(box(1645, 0, 1700, 40))),
            (10, "it's/odd", "X", None),
        ],
        "building_changes": [
            (1, 1, "update", 4, 6, day(2), day(3)),
            (1, 1, "update", 4, 6, day(2), day(3)),
            (2, 1, "update", 5, 9, day(1), day(400)),
            (3, 5, "remove", 7, 1, day(5), day(5)),
            (4, 5, "add", 3, 2, day(0), day(30)),
            (6, 950, "add", 12, None, day(9), day(39.001)),
            (5, 950, "remove", None, None, day(9), day(50)),
            (7, 902, "add", None, 4, day(9), day(9)),
        ],
        "deliveries": [
            (1, "parcels", "p.dbf", "windows-1252", day(1), parcel_file),
            (2, "parcels", "p.dbf", "utf-8", day(2), parcel_file[:-9]),
            (3, "parcels", "p.dbf", "utf-8", day(3), b""),
            (4, "centroids", "c.dbf", "utf-8", day(1), centroid_file),
            (5, "picks", "g.dbf", "utf-8", day(1), pick_file),
            (6, "buildings", "b.csv", "utf-8", day(1), building_file),
            (7, "estimates", "e.csv", "utf-8", day(1), first_revision),
            (8, "estimates", "e.csv", "utf-8", day(2), second_revision),
            (9, "estimates", "e.csv", "utf-8", day(2), b""),
            (
                10,
                "parcels",
                "p.dbf",
                "utf-8",
                day(1),
                build_dbase_file([("Unused", "C", 3)], []),
            ),
        ],
        "aoi_deliveries": [
            (
                delivery_id,
                "aoi_blocks",
                "aoi.dbf",
                "utf-8",
                day(received_day),
                content,
                project,
                mode,
            )
            for delivery_id, received_day, content, project, mode in [
                (21, 1, build_aoi_file("B01"), "Docks", 2),
                (22, 2, build_aoi_file("B03"), "Docks", 3),
                (
                    23,
                    2,
                    build_aoi_file(
                        "B02", " B02", "B09", "", "B88", "B04", deleted=(6,)
                    ),
                    "Docks",
                    5,
                ),
                (24, 3, build_aoi_file("B04")[:-3], "Docks", 5),
                (25, 1, build_aoi_file("B02", "B05", "B16"), SPECIAL_CHARS_LABEL, 4),
                (26, 1, build_aoi_file("B08"), "", 2),
                (27, 1, build_aoi_file("B01"), "Emptied", 2),
                (28, 2, build_aoi_file(), "Emptied", 2),
                (29, 1, build_aoi_file("B01", field="BLOCK"), "Lost", 2),
                (30, 1, build_aoi_file("B01"), "Regional", 1),
            ]
        ],
        "run_settings": [
            (1, "../a b/*", 6, "2017"),
            (2, "../a b/*", 5, "2017"),
            (3, "../a b/*", 7, "2017"),
            (4, "", 1, "2010"),
            (5, None, 1, "2010"),
            (6, "x", 1, "201"),
        ],
    }
