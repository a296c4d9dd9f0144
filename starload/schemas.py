"""Table specifications for the listening-log star schema.

One :class:`TableSpec` per table drives everything that depends on a table's
shape: the DDL, the type conversion of loaded text, the not-null and byte-width
guards applied on write, and the key audits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Bare decimals of the source schema have no scale; whole numbers up to 18 digits.
DECIMAL = T.DecimalType(18, 0)

# Byte width of a string column that declares none.
DEFAULT_WIDTH = 65535

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "decimal": DECIMAL,
    "timestamp_ntz": T.TimestampNTZType(),
}

_DDL = {
    "string": "STRING",
    "int": "INT",
    "bigint": "BIGINT",
    "decimal": "DECIMAL(18,0)",
    "timestamp_ntz": "TIMESTAMP_NTZ",
}


@dataclass(frozen=True)
class TableSpec:
    """Shape and rules of one table.

    ``columns`` lists ``(name, type)`` in table order, with types among
    ``string, int, bigint, decimal, timestamp_ntz``. ``widths`` holds the byte
    limit of string columns that differ from :data:`DEFAULT_WIDTH`.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    required: frozenset[str] = frozenset()
    widths: dict[str, int] = field(default_factory=dict)
    primary_key: str | None = None
    sort_key: str | None = None
    bucketed: bool = False

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def kind(self, column: str) -> str:
        return dict(self.columns)[column]

    def spark_type(self, column: str) -> T.DataType:
        return _TYPES[self.kind(column)]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, _TYPES[k], c not in self.required) for c, k in self.columns]
        )

    def width(self, column: str) -> int:
        return self.widths.get(column, DEFAULT_WIDTH)

    @property
    def string_columns(self) -> list[str]:
        return [c for c, k in self.columns if k == "string"]

    @property
    def numeric_columns(self) -> list[str]:
        return [c for c, k in self.columns if k in ("int", "bigint", "decimal")]

    def ddl_columns(self) -> str:
        return ", ".join(
            f"{c} {_DDL[k]}{' NOT NULL' if c in self.required else ''}" for c, k in self.columns
        )


STAGING_EVENTS = TableSpec(
    name="staging_events",
    columns=(
        ("artist", "string"),
        ("auth", "string"),
        ("first_name", "string"),
        ("gender", "string"),
        ("item_in_session", "int"),
        ("last_name", "string"),
        ("length", "decimal"),
        ("level", "string"),
        ("location", "string"),
        ("method", "string"),
        ("page", "string"),
        ("registration", "decimal"),
        ("session_id", "int"),
        ("song", "string"),
        ("status", "int"),
        ("ts", "bigint"),
        ("user_agent", "string"),
        ("user_id", "int"),
    ),
    widths={"gender": 1, "level": 256, "page": 300},
)

STAGING_SONGS = TableSpec(
    name="staging_songs",
    columns=(
        ("num_songs", "int"),
        ("artist_id", "string"),
        ("artist_latitude", "decimal"),
        ("artist_longitude", "decimal"),
        ("artist_location", "string"),
        ("artist_name", "string"),
        ("song_id", "string"),
        ("title", "string"),
        ("duration", "decimal"),
        ("year", "int"),
    ),
)

SONGPLAYS = TableSpec(
    name="songplays",
    columns=(
        ("songplay_id", "int"),
        ("start_time", "timestamp_ntz"),
        ("user_id", "int"),
        ("level", "string"),
        ("song_id", "string"),
        ("artist_id", "string"),
        ("session_id", "int"),
        ("location", "string"),
        ("user_agent", "string"),
    ),
    required=frozenset({"songplay_id", "start_time"}),
    widths={"level": 50},
    primary_key="songplay_id",
    sort_key="start_time",
    bucketed=True,
)

USERS = TableSpec(
    name="users",
    columns=(
        ("user_id", "int"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("gender", "string"),
        ("level", "string"),
    ),
    required=frozenset({"user_id", "first_name", "last_name"}),
    widths={"gender": 1, "level": 50},
    primary_key="user_id",
    sort_key="user_id",
)

SONGS = TableSpec(
    name="songs",
    columns=(
        ("song_id", "string"),
        ("title", "string"),
        ("artist_id", "string"),
        ("year", "int"),
        ("duration", "decimal"),
    ),
    required=frozenset({"song_id", "title", "artist_id"}),
    primary_key="song_id",
    sort_key="song_id",
)

ARTISTS = TableSpec(
    name="artists",
    columns=(
        ("artist_id", "string"),
        ("name", "string"),
        ("location", "string"),
        ("lattitude", "decimal"),
        ("longitude", "decimal"),
    ),
    required=frozenset({"artist_id", "name"}),
    primary_key="artist_id",
    sort_key="artist_id",
)

TIMES = TableSpec(
    name="times",
    columns=(
        ("start_time", "timestamp_ntz"),
        ("hour", "int"),
        ("day", "int"),
        ("week", "int"),
        ("month", "int"),
        ("year", "int"),
        ("weekday", "int"),
    ),
    required=frozenset({"start_time", "hour", "day", "week", "month", "year", "weekday"}),
    primary_key="start_time",
    sort_key="start_time",
    bucketed=True,
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
# Star tables in the order they are filled: referenced dimensions before the fact.
STAR_TABLES = (ARTISTS, SONGS, TIMES, USERS, SONGPLAYS)
ALL_TABLES = (STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIMES)
SPECS = {t.name: t for t in ALL_TABLES}

# Declared foreign keys: (name, child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("fk_start_time_log", "songplays", "start_time", "times", "start_time"),
    ("fk_user_log", "songplays", "user_id", "users", "user_id"),
    ("fk_song_log", "songplays", "song_id", "songs", "song_id"),
    ("fk_artist_log", "songplays", "artist_id", "artists", "artist_id"),
    ("fk_artist_song", "songs", "artist_id", "artists", "artist_id"),
)

# Event log keys, in staging column order, that the default path list names.
EVENT_JSON_KEYS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
)
