"""Reference SQL defining each named query's expected result, used to validate the jobs against DuckDB.

Each statement is stored in ``<query>.sql`` next to the query's module. It can read every table in a
data folder as a view, and reference the SQL fragments below as ``$name`` placeholders.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

PLANS_FOLDER = Path(__file__).parent

_NO_NAN = (
    "NOT (isnan(bbox.xmin) OR isnan(bbox.ymin) OR isnan(bbox.xmax) OR isnan(bbox.ymax))"
)
_WKT = "try(st_astext(st_geomfromwkb(geometry)))"
_POINT = rf"regexp_extract({_WKT}, '^POINT[ ZM]*\((\S+) ([^ )]+)', ['x', 'y'])"

# Always exclude NaN explicitly: DuckDB optimises comparisons away based on Parquet statistics, which ignore NaN.
SQL_FRAGMENTS = {
    "features": """(
        SELECT 'places' AS theme, 'place' AS type, * FROM places
        UNION ALL BY NAME SELECT 'buildings' AS theme, 'building' AS type, * FROM buildings
        UNION ALL BY NAME SELECT 'admins' AS theme, 'administrative_boundary' AS type, * FROM boundaries)""",
    "datasets": """(SELECT *, theme || '_' || type AS name FROM (VALUES
        (1, 'places', 'place', 'places'),
        (2, 'buildings', 'building', 'buildings'),
        (3, 'admins', 'administrative_boundary', 'boundaries')) AS listed(number, theme, type, source))""",
    "no_nan": _NO_NAN,
    "in_region": f"""coalesce(
        bbox.xmin < (-52.6)::FLOAT AND bbox.xmax > (-141)::FLOAT
        AND bbox.ymin < 83.1::FLOAT AND bbox.ymax > 41.7::FLOAT AND {_NO_NAN}, false)""",
    "has_centre": f"""(bbox.xmin BETWEEN -180 AND bbox.xmax AND bbox.xmax <= 180
        AND bbox.ymin BETWEEN -90 AND bbox.ymax AND bbox.ymax <= 90 AND {_NO_NAN})""",
    "centre": "(bbox.xmin::DOUBLE + bbox.xmax) / 2 AS lon, (bbox.ymin::DOUBLE + bbox.ymax) / 2 AS lat",
    "point": f"try_cast({_POINT}.x AS DOUBLE) AS lon, try_cast({_POINT}.y AS DOUBLE) AS lat",
    "tile_x": "least(floor(2 ^ zoom * (lon + 180) / 360), 2 ^ zoom - 1)::INT",
    "tile_y": "least(greatest(floor(2 ^ zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2), 0), 2 ^ zoom - 1)::INT",
    "wkt": _WKT,
    "plausible": "(height > 0 AND height <= 1000 AND NOT isnan(height))",
    "credible": "(confidence BETWEEN 0 AND 1 AND NOT isnan(confidence))",
    "name_key": r"trim(regexp_replace(lower(nfc_normalize(names.primary)), '[\t-\r\x85\p{Z}]+', ' ', 'g'))",
    "counting_changes": """(SELECT DISTINCT ON (change_id) * FROM place_changes
        WHERE changed_at IS NOT NULL AND change_type IN ('added', 'changed', 'removed'))""",
}


def render_sql(statement: str) -> str:
    """Substitute ``SQL_FRAGMENTS`` into a statement's ``$name`` placeholders."""
    return Template(statement).substitute(SQL_FRAGMENTS)


def load_expected_queries(folder: Path = PLANS_FOLDER) -> dict[str, str]:
    """Recursively load and render the ``.sql`` files in a folder, keyed by query name."""
    return {
        path.stem: render_sql(path.read_text(encoding="utf-8"))
        for path in sorted(folder.rglob("*.sql"))
    }
