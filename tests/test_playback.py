"""Playback reports and delivery profiles on odd rows. All plays and records are made up for the tests, some malformed."""

import random
from collections import Counter, defaultdict

from starload.operators.playback import DAY_MS, HOUR_MS, peak_concurrent_plays, song_skips

PLAYS = "page string, ts long, length double, session_id int, user_id int, artist string, song string, item_in_session int"


def test_skips_over_several_days(spark):
    rng = random.Random(6)
    rows = [("NextSong", DAY_MS - 200_000 + 20_000 * rng.randrange(20) + DAY_MS * rng.randrange(2), rng.choice([None, 0.9, 30.5, 90.0]),
             rng.randrange(3), rng.choice([None, 1]), "A", f"s{rng.randrange(5)}", i) for i in range(120)]
    want = defaultdict(lambda: [0, 0])
    for _, ts, length, session, user, artist, song, _ in rows:
        later = [r[1] for r in rows if r[3] == session and r[4] == user and r[1] > ts]
        if later and length is not None:
            want[artist, song][0] += 1
            want[artist, song][1] += min(later) < ts + 1000 * int(length)
    got = song_skips(spark.createDataFrame(rows + rows[:9], PLAYS)).collect()
    assert {(r.artist, r.song): [r.plays, r.skipped] for r in got} == want
    assert all(r.skip_rate == r.skipped / r.plays for r in got)


def test_peaks_of_long_plays_and_idle_hours(spark):
    start = 400_000 * HOUR_MS
    plays = [(0, 3 * 3600 + 60), (0, 0.5), (1000, 10), (11_000, 10), (11_000, 10), (20 * HOUR_MS, 3600), (21 * HOUR_MS, 5), (-HOUR_MS // 2, 1800.9)]
    rows = [("NextSong", start + at, float(length), 1, 1, "A", "s", i) for i, (at, length) in enumerate(plays)]
    running = Counter()
    for at, length in plays:
        for second in range(at // 1000, at // 1000 + int(length)):
            running[second] += 1
    want = {}
    for second, n in sorted(running.items()):
        hour = second // 3600
        if n > want.get(hour, (0, 0))[0]:
            want[hour] = (n, start + 1000 * second)
    got = peak_concurrent_plays(spark.createDataFrame(rows + rows[:2], PLAYS)).collect()
    assert {(r.peak_ts - start) // HOUR_MS: (r.peak, r.peak_ts) for r in got} == want and len(got) == len(want)
    assert peak_concurrent_plays(spark.createDataFrame([], PLAYS)).count() == 0
