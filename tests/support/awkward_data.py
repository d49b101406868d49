"""Generate a small, fully synthetic dataset covering the edge cases that the table schemas allow.

Geometries are snapped to a coarse power-of-two grid, so shared vertices, shared edges and collinear
edges are common and exact. Features cluster on the region boundary, at the origin, on the antimeridian
and near the pole. To simulate skew, one building ID, one position and one changed place each account
for about a third of the rows in their tables.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.geometry import parse, rectangle, wkb

NAN = math.nan
STEP = 2.0**-13
START = datetime(2025, 1, 22, tzinfo=timezone.utc)
TOWNS = [
    (-79.5, 46.5),
    (-141.0, 60.0),
    (0.0, 0.0),
    (-100.0, 50.0),
    (-96.0, 56.0),
    (179.9921875, -17.0),
]

TEXT = pa.string()
NUMBER = pa.float64()
TIME = pa.timestamp("us", "UTC")
BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")
GEOMETRY_FIELDS = {
    "geometry": pa.binary(),
    "bbox": pa.struct(dict.fromkeys(BBOX_FIELDS, pa.float32())),
}
FEATURE_FIELDS = {"id": TEXT, **GEOMETRY_FIELDS}
SCHEMAS = {
    "buildings": {
        **FEATURE_FIELDS,
        "height": NUMBER,
        "num_floors": pa.int32(),
        "class": TEXT,
        "provider": TEXT,
        "update_time": TIME,
    },
    "places": {
        **FEATURE_FIELDS,
        "names": pa.struct({"primary": TEXT, "common": pa.map_(TEXT, TEXT)}),
        "categories": pa.struct({"primary": TEXT, "alternate": pa.list_(TEXT)}),
        "confidence": NUMBER,
        "addresses": pa.list_(pa.struct({"freeform": TEXT, "locality": TEXT})),
        "sources": pa.list_(
            pa.struct(
                {"provider": TEXT, "record_id": TEXT, "confidence": pa.decimal128(4, 3)}
            )
        ),
        "update_time": TIME,
    },
    "boundaries": {
        **FEATURE_FIELDS,
        "admin_level": pa.int32(),
        "maritime": pa.bool_(),
        "update_time": TIME,
    },
    "places_prior": {
        **FEATURE_FIELDS,
        "names": pa.struct({"primary": TEXT}),
        "categories": pa.struct({"primary": TEXT}),
        "confidence": NUMBER,
        "website": TEXT,
        "update_time": TIME,
    },
    "buildings_legacy": {
        **FEATURE_FIELDS,
        "bbox": pa.struct(dict.fromkeys(("minx", "maxx", "miny", "maxy"), NUMBER)),
        "height": NUMBER,
        "num_floors": pa.int64(),
        "class": TEXT,
        "update_time": TEXT,
    },
    "place_changes": {
        "change_id": pa.int64(),
        "place_id": TEXT,
        "change_type": TEXT,
        "changed_at": TIME,
        "received_at": TIME,
        **GEOMETRY_FIELDS,
        "place_name": TEXT,
        "category": TEXT,
        "confidence": NUMBER,
    },
    "admin_areas": {
        "area_id": pa.int64(),
        "parent_id": pa.int64(),
        "admin_level": pa.int32(),
        "country_code": TEXT,
        "area_name": TEXT,
        **GEOMETRY_FIELDS,
    },
    "extract_regions": {
        "region_id": pa.int64(),
        "region_name": TEXT,
        **dict.fromkeys(("min_lon", "min_lat", "max_lon", "max_lat"), NUMBER),
    },
}

# Deliberately null, empty and malformed geometries.
INVALID_GEOMETRIES = [
    None,
    b"",
    b"\x01",
    wkb("POINT", (1, 2))[:-1],
    wkb("POINT", (1, 2)) + b"\0",
    b"\x02" + wkb("POINT", (1, 2))[1:],
    b"\x01\x63\0\0\0" + bytes(16),
    b"\x01\x02\0\0\0\xff\xff\xff\xff",
    b"\x01\x05\0\0\0\x01\0\0\0" + wkb("POINT", (1, 2)),
    wkb("POINT", (NAN, NAN)),
    wkb("POINT", (NAN, NAN), "Z", ">"),
    wkb("LINESTRING", []),
    wkb("POLYGON", []),
    wkb("POLYGON", [[]]),
    wkb("MULTIPOLYGON", [[]]),
    wkb("MULTILINESTRING", [[]]),
    wkb("GEOMETRYCOLLECTION", []),
]
NAMES = [
    *(None, "", " ", "NULL", "Cafeteria"),
    *(
        "Café Nord",
        "CAFE\N{COMBINING ACUTE ACCENT}  NORD ",
        "café\N{NO-BREAK SPACE}nord",
        "l'École-café",
    ),
    *(
        'a "quoted", name\\',
        "two\nlines\r\n",
        "\tBank",
        "bank",
        "\u041a\u0430\u0444\u0435 2",
        "cafe2",
        "\U0001f332",
    ),
]
CATEGORIES = [None, "", "cafe", "cafe", "cafe ", "pharmacy", "Pharmacy", "bank"]
CONFIDENCES = [None, NAN, -1.0, 77.0, 0.0, 0.5, 0.5, 0.9, 1.0]
HEIGHTS = [
    None,
    NAN,
    math.inf,
    -1.0,
    0.0,
    0.5,
    2.0,
    8.0,
    8.0,
    8.0,
    9.5,
    32.0,
    33.0,
    1000.0,
    9999.0,
]
LEGACY_TIMES = [
    *(
        None,
        "",
        "unknown",
        "2023-02-30T00:00:00Z",
        "2023-02-03",
        "2023-02-03T04:05:06",
        "2023-02-03T24:00:00Z",
    ),
    *(
        "2023-02-03T04:05:06Z\n",
        "2023-02-03T04:05:06.5Z",
        "2023-02-03T04:05:06Z",
        "2024-02-29T23:00:00-05:30",
    ),
]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to `data_dir` as Parquet. Omitted tables are empty and omitted values are null."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def feature(name: str, geometry: bytes | None, **values) -> dict:
    """Build a feature row with a bounding box derived from its geometry."""
    parsed = parse(geometry)
    bbox = parsed.box if parsed and parsed.positions else (-79.5, 46.5, -79.5, 46.5)
    return {
        "id": name,
        "geometry": geometry,
        "bbox": dict(zip(BBOX_FIELDS, bbox)),
        **values,
    }


def star_ring(x: float, y: float, radius: float, num_vertices: int) -> list:
    """Return a closed, star-shaped ring snapped to the grid."""
    polar_coords = [
        (2 * math.pi * i / num_vertices, radius * (1, 0.8, 0.95)[i % 3])
        for i in range(num_vertices)
    ]
    ring = [
        (
            x + STEP * round(r * math.cos(a) / STEP),
            y + STEP * round(r * math.sin(a) / STEP),
        )
        for a, r in polar_coords
    ]
    return ring + ring[:1]


class EdgeCaseGenerator(random.Random):
    def position(self, origin, max_steps: int = 12) -> tuple:
        return origin[0] + STEP * self.randint(-max_steps, max_steps), origin[
            1
        ] + STEP * self.randint(-max_steps, max_steps)

    def encode(self, name: str, coordinates) -> bytes:
        return wkb(
            name,
            coordinates,
            self.choice(["", "", "", "Z", "M", "ZM"]),
            self.choice("<<<>"),
        )

    def feature(self, geometry: bytes | None, **values) -> dict:
        row = feature(f"{self.getrandbits(128):032x}", geometry, **values)
        bbox = row["bbox"]
        invalid_bboxes = [
            None,
            {**bbox, "ymax": None},
            {**bbox, "xmax": NAN},
            {**bbox, "xmin": bbox["xmax"] + 9},
        ]
        invalid_bboxes.append({field: value + 0.25 for field, value in bbox.items()})
        row["bbox"] = self.choice(invalid_bboxes) if self.random() < 0.08 else bbox
        return {
            "update_time": self.choice([None, START - timedelta(self.randrange(900))]),
            **row,
        }

    def footprint(self, town) -> bytes:
        x, y = self.position(town, 16)
        shell = rectangle(
            x, y, x + STEP * self.randint(1, 5), y + STEP * self.randint(1, 5)
        )
        random_ring = [self.position((x, y), 3) for _ in range(self.randint(1, 6))]
        nested_rings = [
            rectangle(
                x - steps * STEP, y - steps * STEP, x + steps * STEP, y + steps * STEP
            )
            for steps in (6, 5)
        ]
        if self.random() < 0.1:
            return self.encode(
                "MULTIPOLYGON", [[shell], [[(px - 9 * STEP, py) for px, py in shell]]]
            )
        polygons = [
            [shell],
            [shell],
            [shell[::-1]],
            [shell[:-1]],
            [random_ring + random_ring[:1]],
            [shell, random_ring],
            nested_rings,
        ]
        return self.encode("POLYGON", self.choice(polygons))

    def buildings(self) -> list[dict]:
        geometries = [self.footprint(town) for town in TOWNS for _ in range(25)]
        geometries += (
            [geometries[0]] * 4
            + INVALID_GEOMETRIES
            + [wkb("POINT", TOWNS[0]), wkb("LINESTRING", TOWNS[:2])]
        )
        geometries += [
            wkb(
                "POLYGON",
                [star_ring(*TOWNS[3], 0.02, 150), star_ring(*TOWNS[3], 0.002, 40)],
            )
        ]
        geometries += [
            wkb(
                "POLYGON", [star_ring(-79.4, 46.5, 0.02, 300)[:-40] + [(-79.45, 46.51)]]
            )
        ]
        geometries += [
            wkb("POLYGON", [rectangle(-96.5, 55.5, -96.0, 56.5)]),
            wkb("POLYGON", [star_ring(40, 89.999, 0.0005, 5)]),
        ]
        rows = [
            self.feature(
                geometry,
                height=self.choice(HEIGHTS),
                num_floors=self.choice([None, -2, 0, 1, 2, 200, 999]),
                provider=self.choice([None, "a", "a", "A", "b"]),
                **{"class": self.choice([None, "", "house", "house", "House", "shed"])},
            )
            for geometry in geometries
        ]
        return rows + rows[:1] * 90 + rows[5:9]

    def points(self) -> list[bytes | None]:
        coords = [self.position(town, 16) for town in TOWNS for _ in range(20)] + [
            TOWNS[0]
        ] * 250
        coords += [
            (-79.5 + self.gauss(0, 0.0012), 46.502 + self.gauss(0, 0.00003))
            for _ in range(350)
        ]
        coords += [(-60 + 0.00033 * step, 50.0) for step in range(30)]
        coords += [
            (self.uniform(-180, 180), 90 - self.random() / 1000) for _ in range(12)
        ]
        coords += [
            (sign * (180 - self.random() / 2000), -17 + self.random() / 1000)
            for sign in (1, -1) * 6
        ]
        coords += [
            (-100.0, 41.7),
            (-100.0, 83.1),
            (-52.6, 50.0),
            (180.0, -90.0),
            (46.5, -179.5),
            (1e-7, 1e16),
        ]
        return (
            [self.encode("POINT", coord) for coord in coords]
            + INVALID_GEOMETRIES
            + [wkb("MULTIPOINT", TOWNS[:1])]
        )

    def places(self) -> list[dict]:
        def random_array(factory):
            return self.choice(
                [None, [], [None], [factory()], [factory(), None, factory(), factory()]]
            )

        def random_names():
            common = self.choice(
                [
                    None,
                    [],
                    [("fr", self.choice(NAMES))],
                    [("FR", "Gare"), ("en", "Old Cafe")],
                ]
            )
            return {"primary": self.choice(NAMES), "common": common}

        def random_categories():
            primary = (
                self.choice(CATEGORIES)
                if self.random() < 0.8
                else f"rare {self.randrange(200)}"
            )
            return {
                "primary": primary,
                "alternate": random_array(lambda: self.choice(CATEGORIES)),
            }

        rows = [
            self.feature(
                point,
                names=random_names() if self.random() < 0.95 else None,
                categories=random_categories() if self.random() < 0.95 else None,
                confidence=self.choice(CONFIDENCES),
                addresses=random_array(lambda: {"locality": self.choice(NAMES)}),
                sources=random_array(
                    lambda: {"provider": self.choice([None, "a", "b", "B"])}
                ),
            )
            for point in self.points()
        ]
        return rows + rows[:30]

    def boundaries(self) -> list[dict]:
        def random_line(town):
            interior_vertices = [
                self.position(town, 30) for _ in range(self.randint(0, 9))
            ]
            return [self.position(town, 2), *interior_vertices, self.position(town, 2)]

        geometries = [
            self.encode("LINESTRING", random_line(town))
            for town in TOWNS
            for _ in range(6)
        ]
        geometries += [
            self.encode(
                "MULTILINESTRING",
                [random_line(town), [], random_line(town)[:1], random_line(town)],
            )
            for town in TOWNS
        ]
        geometries += [
            wkb("LINESTRING", [(-70.0 + step, 45.0), (-69.0 + step, 45.0)])
            for step in range(25)
        ]
        lines = [
            [(-141, 50), (-141, 90)],
            [(-142, 49), (-141, 50), (-142, 51)],
            [(-170, 89), (-170, 20), (-30, 20)],
            [(-170, -85), (170, 85)],
            [(-150, 30), (-40, 85), (-40, 85), (-150, 70)],
            [(-80, 46), (-80, 46)],
            star_ring(-96, 56, 0.01, 90),
        ]
        geometries += [wkb("LINESTRING", line) for line in lines] + INVALID_GEOMETRIES
        members = [wkb("POINT", (0, 0)), wkb("MULTIPOINT", [(NAN, NAN), (-90, 52)])]
        geometries += [
            wkb("GEOMETRYCOLLECTION", members),
            wkb("MULTIPOINT", [(0, 0), (1, 1)]),
        ]
        rings_around_island = [rectangle(-62, 68, -56, 74), rectangle(-61, 69, -57, 73)]
        geometries += [
            wkb("POLYGON", rings_around_island[:1]),
            wkb("POLYGON", rings_around_island),
        ]
        levels = [None, 2, 4, 4]
        maritime_flags = [None, True, False]
        rows = [
            self.feature(
                geometry,
                admin_level=self.choice(levels),
                maritime=self.choice(maritime_flags),
            )
            for geometry in geometries
        ]
        return rows + rows[:5]

    def areas(self) -> list[dict]:
        mainland = [star_ring(-96, 52, 12, 400), rectangle(-100, 50, -98, 51)]
        geometries = [wkb("MULTIPOLYGON", [mainland, [rectangle(-60, 70, -58, 72)]])]
        geometries += [
            wkb("POLYGON", [rectangle(-90, 40, -79.5, 50)[:-1]]),
            wkb("POLYGON", [rectangle(-180, -90, 180, 0)]),
        ]
        geometries += [
            self.encode("POLYGON", [star_ring(*town, radius, 60)])
            for town in TOWNS
            for radius in (0.0015, 0.4)
        ]
        geometries += [
            self.footprint(town) for town in TOWNS for _ in range(3)
        ] + INVALID_GEOMETRIES
        parent_ids = [None, 1, 3, 2, 999, *range(4, len(geometries))]
        return [
            {
                **self.feature(
                    geometry,
                    area_id=area_id,
                    parent_id=parent_ids[area_id],
                    area_name=self.choice(NAMES),
                ),
                "admin_level": self.choice([None, 2, 4, 4, 8]),
                "country_code": (
                    "XA" if area_id < 2 else self.choice([None, None, "XB", "xa"])
                ),
            }
            for area_id, geometry in enumerate(geometries)
        ]

    def prior_places(self, places: list[dict]) -> list[dict]:
        overrides = [
            {},
            {},
            {},
            {"id": "gone"},
            {"geometry": None},
            {"names": None},
            {"confidence": NAN},
        ]
        overrides.append({"categories": {"primary": "bank"}})
        rows = [
            {**place, **self.choice(overrides), "website": self.choice([None, "", "w"])}
            for place in places[::2]
        ]
        rows = list({row["id"]: row for row in rows}.values())
        return rows + rows[:7]

    def legacy_buildings(self, buildings: list[dict]) -> list[dict]:
        rows = []
        for building in buildings[:190]:
            row = self.feature(
                building["geometry"], update_time=self.choice(LEGACY_TIMES)
            )
            bbox, offset = row["bbox"] or {}, STEP * self.choice([0, 0, 0.25, 1])
            legacy_bbox = {
                f"{bound}{axis}": bbox.get(f"{axis}{bound}")
                for axis in "xy"
                for bound in ("min", "max")
            }
            row["bbox"] = (
                {**legacy_bbox, "maxx": legacy_bbox["maxx"] + offset} if bbox else None
            )
            num_floors = self.choice([None, 2, 2**31 - 1, 2**32 - 1])
            rows.append(
                {**row, "num_floors": num_floors, "height": self.choice(HEIGHTS)}
            )
        return rows + rows[:5]

    def changes(self, places: list[dict]) -> list[dict]:
        place_ids = (
            [place["id"] for place in places[:120:3]]
            + ["new", "newer"]
            + [places[0]["id"]] * 20
        )
        rows = []
        for change_id in self.sample(range(10_000), 300):
            event_time = START + timedelta(
                minutes=20 * self.randrange(40), microseconds=self.choice([0, 0, -1])
            )
            delay = timedelta(
                seconds=self.choice([-1.5, 0, 3600, 3600.9, 3601, 700_000])
            )
            row = self.feature(
                self.choice([None, *(wkb("POINT", town) for town in TOWNS)]),
                change_id=change_id,
            )
            row.update(
                place_id=self.choice(place_ids),
                change_type=self.choice(
                    [None, "merged", "REMOVED", "added", "removed", *["changed"] * 3]
                ),
                changed_at=event_time if self.random() < 0.95 else None,
                received_at=event_time + delay,
                place_name=self.choice(NAMES),
                category=self.choice(CATEGORIES),
                confidence=self.choice(CONFIDENCES),
            )
            rows.append(row)
        return rows + rows[::7]


def generate_regions() -> list[dict]:
    bboxes = [
        (-141, 41.7, -52.6, 83.1),
        (-141, 41.7, -52.6, 83.1),
        (-180, -90, 180, 90),
        (-math.inf, -1e30, 500, math.inf),
        (170, -50, -140, 75),
        (-79.5, -90, -79.501, 90),
        (-141, 40, -141, 80),
        (-120, 60, -90, 40),
        (-120, 40, None, 60),
        (-120, 40, NAN, 60),
        (-30, -80, -20, -70),
        (0, 0, 8, 8),
    ]
    columns = list(SCHEMAS["extract_regions"])
    return [
        dict(zip(columns, (region_id, "region", *bbox)))
        for region_id, bbox in enumerate(bboxes)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    generator = EdgeCaseGenerator(seed)
    buildings = generator.buildings()
    places = generator.places()
    return write_tables(
        data_dir,
        buildings=buildings,
        places=places,
        boundaries=generator.boundaries(),
        admin_areas=generator.areas(),
        places_prior=generator.prior_places(places),
        buildings_legacy=generator.legacy_buildings(buildings),
        place_changes=generator.changes(places),
        extract_regions=generate_regions(),
    )
