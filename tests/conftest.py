import collections
import decimal
import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from starload.schemas import STAGING_EVENTS, STAGING_SONGS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starload-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # A zone far from UTC, so that any zone-dependent time logic shows up.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starload-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def bag(rows):
    """Rows as a multiset of normalised tuples."""
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


SONGS = [
    # song_id, title, artist_id, artist_name, artist_location, lat, lon, year, duration
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.91, 10.75, 2001, 152.92036),
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.91, 10.75, 2001, 152.92036),
    ("S2", "Beta", "A1", "Ann", "", None, None, 0, 200.4),
    ("S3", "Beta", "A1", "Ann", "Oslo", 59.2, 10.1, 2005, 201.0),
    (None, "Gamma", "A2", "Bo", "Lima", -12.7, -77.1, 1999, 99.9),
    (None, "Delta", None, "Cy", None, None, None, 0, 10.0),
]

EVENTS = [
    # ts, page, user_id, level, song, artist, session_id
    (1541289600100, "NextSong", 1, "free", "Alpha", "Ann", 10),
    (1541289600900, "NextSong", 1, "free", "Alpha", "Ann", 10),
    (1541289660000, "NextSong", 1, "paid", "Beta", "Ann", 10),
    (1541289720000, "Home", 3, "free", None, None, 40),
    (1541289780000, "NextSong", 2, "free", "Gamma", "Bo", 20),
    (1541894399999, "NextSong", 2, "free", "alpha", "Ann", 20),
    (1546214400000, "NextSong", None, "free", None, None, 30),
    (None, "Home", None, "free", None, None, 50),
]


@pytest.fixture()
def golden(spark):
    """Staging rows for the star builders; names, ids and values are invented for the test."""
    songs = spark.createDataFrame(
        [(1, aid, lat, lon, loc, name, sid, title, dur, year)
         for sid, title, aid, name, loc, lat, lon, year, dur in SONGS],
        "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
        "artist_location string, artist_name string, song_id string, title string, duration double, year int",
    )
    events = spark.createDataFrame(
        [(artist, "Logged In", None if u is None else f"F{u}", None if u is None else "F", 0,
          None if u is None else f"L{u}", None, level, "X", "PUT", page, None, session, song, 200, ts, "UA", u)
         for ts, page, u, level, song, artist, session in EVENTS],
        "artist string, auth string, first_name string, gender string, item_in_session int, last_name string, "
        "length double, level string, location string, method string, page string, registration double, "
        "session_id int, song string, status int, ts bigint, user_agent string, user_id int",
    )
    assert events.columns == STAGING_EVENTS.names and songs.columns == STAGING_SONGS.names
    return events, songs
