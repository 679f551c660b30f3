"""Small synthetic input tables for the tests, including deliberately invalid values."""

import math
import random
from collections.abc import Collection, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from driftgauge.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<feature_name:string,importance:double>>": pa.list_(
        pa.struct({"feature_name": pa.string(), "importance": pa.float64()})
    ),
}


def at(text: str) -> datetime:
    """Parse a string such as ``01-06 05:00`` as a UTC timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}").replace(tzinfo=UTC)


def write_rows(path: Path, schema_ddl: str, rows: Iterable[Sequence]) -> None:
    """Write one Parquet file with a DDL schema such as ``id bigint, name string``."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in _parse_schema(schema_ddl)
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_weeks(data_dir: Path, schema_ddl: str, *weeks: Iterable[Sequence]) -> str:
    """Write a feature table with one version (1, 2, ...) per list of rows, committed each Monday from 6 January."""
    versions = range(1, len(weeks) + 1)
    versioned_rows = [
        (version, *row) for version, rows in zip(versions, weeks) for row in rows
    ]
    write_rows(
        data_dir / "feature_snapshots.parquet",
        f"table_version bigint, {schema_ddl}",
        versioned_rows,
    )
    commits = {
        version: at("01-06 05:00") + timedelta(weeks=version - 1)
        for version in versions
    }
    _write_commit_log(
        data_dir, commits, {version: _parse_schema(schema_ddl) for version in versions}
    )
    return str(data_dir)


def write_input(data_dir: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write an input table using its fixed schema from ``SCHEMAS``."""
    write_rows(data_dir / f"{table}.parquet", SCHEMAS[table], rows)


OLDEST = 10
EMPTY_WEEK = 17
PREVIOUS = 20
LATEST = 22
CURRENT = 23

# Covers a version gap, a Monday with two commits, a Monday with none, and commits on day boundaries.
COMMITS = {
    OLDEST: at("01-06 05:00"),
    11: at("01-13 00:00"),
    12: at("01-16 12:00"),
    14: at("01-20 05:00"),
    15: at("01-20 23:59:59.999999"),
    16: at("01-28 00:00"),
    EMPTY_WEEK: at("02-03 05:00"),
    18: at("02-24 05:00"),
    19: at("03-03 05:00"),
    PREVIOUS: at("03-10 05:00"),
    21: at("03-16 23:59:59"),
    LATEST: at("03-17 13:00"),
    CURRENT: at("03-19 10:00"),
}

HOT_ID = 2**40
EDGE_CASE_STRINGS = [
    "",
    " ",
    "(null)",
    "(absent)",
    " N/A ",
    "café",
    "café",
    "CAFÉ\t",
    "￮",
    "\U0001f600",
]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 0.0, -0.0, -7.5]

# Each feature's storage type and candidate values. Random nulls are injected separately.
FEATURES = {
    "source_system": ("string", ["crm", "web", "Web"]),
    "hh_country": ("string", ["GB"]),
    "hh_region": ("string", ["north", "south", "(null)"]),
    "hh_postcode": ("string", [f"{number:03}" for number in range(40)]),
    "hh_income_band": ("string", ["low", "mid", "high"]),
    "hh_life_stage": ("string", EDGE_CASE_STRINGS),
    "hh_ownership": ("string", ["own", "rent", "(null)"]),
    "hh_size": ("int", [1, 2, -3]),
    "hh_segment": ("string", [f"S{number}" for number in range(19)]),
    "hh_vehicles": ("string", ["0", "1"]),
    "hh_landline": ("boolean", [True, False]),
    "hh_broadband": ("string", ["fibre", "copper"]),
    "hh_property_value": ("double", [*EDGE_CASE_NUMBERS, *range(1000, 90000, 1000)]),
    "hh_affluence_scr": ("int", [1, 5, 5, 5, 9]),
    "ind_age_band": ("string", ["young", "old"]),
    "ind_occupation": ("string", [f"job {number}" for number in range(20)]),
    "ind_employer": (
        "string",
        [
            *EDGE_CASE_STRINGS,
            'a "b",\nc',
            "x" * 3000 + "1",
            "x" * 3000 + "2",
            *"abcdefghijAB",
        ],
    ),
    "ind_signup_source": ("string", ["shop", "app"]),
    "ind_loyalty_tier": ("string", ["gold", "silver", "none"]),
    "ind_channel": ("string", ["mail", "phone"]),
    "ind_engagement": ("string", ["idle", "active", "keen"]),
    "ind_payment_method": ("string", ["card", "cash", ""]),
    "ind_value_band": ("string", [None]),
    "ind_email_opt_in": ("boolean", [True, False]),
    "ind_spend_value": (
        "double",
        [*EDGE_CASE_NUMBERS, *[number / 4 for number in range(60)]],
    ),
    "ind_churn_scr": ("double", [number / 20 for number in range(21)]),
    "interest_tags": (
        "array<string>",
        [[], [None], ["a", "a", None], ["a", "b"], ["b", "a"], ["A", ""]],
    ),
    "ind_app_user": ("boolean", [True, False]),
}

_DEFAULT_RULES = ["hh_", "ind_"], ["_value", "_scr"], ["customer_id", "household_id"]
CONFIGS = [
    (1, "usual", 1, 2, 5.0, "customer_id", *_DEFAULT_RULES, 2, 20),
    (
        2,
        "by household",
        1,
        3,
        0.0,
        "household_id",
        ["hh_", "hh_s", None],
        [None],
        [None, "hh_size"],
        0,
        4,
    ),
    (3, "reversed", 2, 1, 2.5, "customer_id", ["ind_a", "source_"], [], [], 3, 21),
    (4, "one week twice", 2, 2, 5.0, "customer_id", *_DEFAULT_RULES, 2, 3),
    (5, "an empty week", 4, 5, 5.0, "hh_region", *_DEFAULT_RULES, 2, 3),
    (6, "no such week", 0, 1, 5.0, "customer_id", *_DEFAULT_RULES, 2, 20),
    (7, "no such column", 1, 2, 5.0, "Customer_Id", ["HH_"], [], [], 2, 20),
    (8, None, 1, 2, 5.0, "customer_id", [], [""], [], 5, 5),
]

MODELS = [
    (
        1,
        "offers",
        True,
        COMMITS[12],
        [("ind_channel", 0.5), ("ind_channel", 0.25), ("hh_ownership", None)],
    ),
    (
        2,
        "churn",
        True,
        at("01-01 00:00"),
        [("ind_loyalty_tier", 1.0), ("ind_churn_scr", 1.0), (None, 1.0), None],
    ),
    (3, "upsell", True, at("02-04 00:00"), [("hh_size", 1.0), ("hh_unheard_of", 1.0)]),
    (
        4,
        "calls",
        True,
        at("03-04 00:00"),
        [("hh_landline", 1.0), ("ind_app_user", 1.0), ("hh_country", 1.0)],
    ),
    (5, "retired", False, None, [("ind_channel", 1.0)]),
    (6, "blank", True, None, None),
]


def write_edge_case_tables(
    data_dir: Path, empty_versions: Collection[int] = (), events: int = 1500
) -> str:
    """Write all input tables, with ``events`` updates and contacts. One hot customer ID has a third of all rows."""
    draw = random.Random(7)
    base_ddl = "table_version bigint, customer_id bigint, household_id bigint, refreshed_at timestamp"
    schema_ddl = ", ".join(
        [base_ddl, *[f"{name} {dtype}" for name, (dtype, _) in FEATURES.items()]]
    )
    rows = [
        row
        for row in _generate_snapshots(draw)
        if row[0] not in {EMPTY_WEEK, *empty_versions}
    ]
    write_rows(
        data_dir / "feature_snapshots.parquet", schema_ddl, draw.sample(rows, len(rows))
    )
    _write_commit_log(
        data_dir,
        COMMITS,
        {
            version: _declared_columns(version, _parse_schema(schema_ddl)[1:])
            for version in COMMITS
        },
    )
    write_input(data_dir, "monitor_configs", CONFIGS)
    write_input(data_dir, "marketing_models", MODELS)
    for table, generate_event in (
        ("feature_updates", _generate_update),
        ("campaign_contacts", _generate_contact),
    ):
        unique_events = [generate_event(draw, number) for number in range(events)]
        with_duplicates = unique_events + unique_events[::9] + unique_events[:1] * 200
        write_input(data_dir, table, draw.sample(with_duplicates, len(with_duplicates)))
    return str(data_dir)


def _parse_schema(schema_ddl: str) -> list[tuple[str, str]]:
    return [tuple(field.rsplit(" ", 1)) for field in schema_ddl.split(", ")]


def _write_commit_log(
    data_dir: Path,
    commits: dict[int, datetime],
    columns: dict[int, list[tuple[str, str]]],
) -> None:
    write_input(
        data_dir,
        "table_commits",
        [(v, ts, "WRITE", "load" if v % 2 else None) for v, ts in commits.items()],
    )
    column_rows = [
        (version, ordinal, *field)
        for version in commits
        for ordinal, field in enumerate(columns[version], start=1)
    ]
    write_input(data_dir, "version_columns", column_rows)


def _version_has_column(version: int, name: str) -> bool:
    return {
        "hh_broadband": version > 15,
        "ind_app_user": version >= LATEST,
        "hh_landline": version < CURRENT,
    }.get(name, True)


def _declared_columns(
    version: int, columns: list[tuple[str, str]]
) -> list[tuple[str, str]]:
    type_overrides = {"hh_vehicles": "double" if version >= PREVIOUS else "int"}
    return [
        (name, type_overrides.get(name, dtype))
        for name, dtype in columns
        if _version_has_column(version, name)
    ]


def _maybe_null(draw: random.Random, value, null_rate: float = 0.06):
    return None if draw.random() < null_rate else value


def _value(draw: random.Random, name: str):
    return _maybe_null(draw, draw.choice(FEATURES[name][1]))


def _apply_upstream_faults(version: int, name: str, value):
    """Apply a version's upstream faults to a value: a renamed category, type change, nulled column or label swap."""
    if not _version_has_column(version, name) or (name, version) == (
        "hh_ownership",
        PREVIOUS,
    ):
        return None
    start_version, replacements = {
        "ind_channel": (19, {"mail": "post"}),
        "hh_vehicles": (PREVIOUS, {"0": "0.0", "1": "1.0"}),
        "ind_loyalty_tier": (LATEST, {"gold": "silver", "silver": "gold"}),
    }.get(name, (math.inf, {}))
    return replacements.get(value, value) if version >= start_version else value


def _generate_snapshots(draw: random.Random) -> list[tuple]:
    ids = [*range(-5, 130), 1, 2, 2, None, None, None, *[HOT_ID] * 70]
    profiles = [
        {"household": draw.randrange(90)}
        | {name: _value(draw, name) for name in FEATURES}
        for _ in ids
    ]
    rows = []
    for version, committed_at in COMMITS.items():
        for customer_id, profile in zip(ids, profiles):
            for name in FEATURES:
                change_rate = (
                    0.03
                    if name != "ind_engagement"
                    else 0.4 if version <= PREVIOUS else 0
                )
                if draw.random() < change_rate:
                    profile[name] = _value(draw, name)
            if draw.random() < 0.02:
                profile["household"] = draw.choice([None, -1, draw.randrange(200)])
            refreshed_at = _maybe_null(
                draw,
                committed_at
                - timedelta(hours=draw.choice([-1, 0, 168, draw.uniform(0, 400)])),
            )
            features = [
                _apply_upstream_faults(version, name, profile[name])
                for name in FEATURES
            ]
            (num_copies,) = draw.choices([0, 1, 2], [6, 92, 2])
            rows += [
                (version, customer_id, profile["household"], refreshed_at, *features)
            ] * num_copies
    return rows


def _random_customer_id(draw: random.Random) -> int | None:
    return _maybe_null(
        draw, HOT_ID if draw.random() < 1 / 3 else draw.randrange(-5, 140), 0.02
    )


def _generate_update(draw: random.Random, number: int) -> tuple:
    base_time = draw.choice(
        [COMMITS[PREVIOUS], COMMITS[LATEST], COMMITS[CURRENT], at("03-21 00:00")]
    )
    event_time = base_time + timedelta(
        seconds=draw.choice([0, -1, 1, draw.randrange(90), draw.randrange(40_000)])
    )
    delay = timedelta(hours=draw.choice([0, 0, 0, -1, 6, 24, 24.001, 200]))
    feature = draw.choice(
        [
            *FEATURES,
            *[name for name in FEATURES if name.startswith("ind_")] * 3,
            "IND_CHANNEL",
        ]
    )
    domain_value = str(_value(draw, feature.lower())).lower()
    raw_value = draw.choice(
        [
            domain_value,
            domain_value,
            domain_value,
            draw.choice(["1\n", " 1", "1.", "-0", "١", "TRUE", "(null)"]),
        ]
    )
    return (
        HOT_ID + number,
        _random_customer_id(draw),
        _maybe_null(draw, event_time, 0.02),
        event_time + delay,
        _value(draw, "source_system"),
        draw.choice([*["set"] * 25, "delete", "delete", "SET", None]),
        _maybe_null(draw, feature, 0.02),
        _maybe_null(draw, raw_value),
    )


def _generate_contact(draw: random.Random, number: int) -> tuple:
    contacted_at = draw.choice(list(COMMITS.values())) + timedelta(
        seconds=draw.choice([0, -1, draw.randrange(500_000)])
    )
    score = draw.choice(
        [0.0, -0.0, 0.25, 0.25, 1.0, -1.0, math.nan, None, draw.random(), draw.random()]
    )
    model_id = _maybe_null(draw, draw.randrange(1, 8))
    return (
        number,
        _random_customer_id(draw),
        model_id,
        _maybe_null(draw, contacted_at, 0.02),
        score,
        _maybe_null(draw, draw.random() < 0.3),
    )
