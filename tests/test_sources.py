"""Record framing, text extraction and file reading, checked against Python's own JSON parser.

The records are invented for the test.
"""

import json
import os
import tempfile

from starload.sources import files, records

LINES = "file string, line_no int, raw string"


def _python_objects(body):
    """Every top-level object of a document, by repeated raw_decode."""
    decoder, out, i = json.JSONDecoder(), [], 0
    while True:
        while i < len(body) and body[i].isspace():
            i += 1
        if i >= len(body):
            return out
        _, end = decoder.raw_decode(body, i)
        out.append(body[i:end])
        i = end


def test_documents_split_like_a_json_parser(spark):
    bodies = [
        '{\n    "a": 1,\n    "t": "x}{y"\n}\n',
        '{"a": "q\\"}"}\r\n{"b": {"c": [1, {"d": 2}]}}',
        '{"a": 1}{"b": 2}   {"c": "\\u00e9"}\n\n',
        '{"nested": {"one": {"two": {"three": 3}}}}',
    ]
    docs = spark.createDataFrame([(f"d{i}", b) for i, b in enumerate(bodies)], "file string, body string")
    got = sorted((r.file, r.raw) for r in records.scan_song_documents(docs).collect())
    want = sorted((f"d{i}", o) for i, b in enumerate(bodies) for o in _python_objects(b))
    assert got == want


def test_log_lines_are_trimmed_and_blank_lines_dropped(spark):
    lines = spark.createDataFrame(
        [("f", 1, '{"a":1}\r'), ("f", 2, ""), ("f", 3, '  {"a":2}  '), ("f", 4, "\r"), ("f", 5, '{"a":1}\r')],
        LINES,
    )
    got = [r.raw for r in records.scan_log_records(lines).orderBy("line_no").collect()]
    assert got == ['{"a":1}', '{"a":2}', '{"a":1}']


def test_files_are_read_through_nested_folders(spark):
    root = tempfile.mkdtemp(prefix="starload-files-")
    deep = os.path.join(root, "log_data", "2018", "11")
    os.makedirs(deep)
    with open(os.path.join(deep, "2018-11-02-events.json"), "w") as fh:
        fh.write('{"a":1}\n{"a":2}\r\n{"a":3}\n')
    song_dir = os.path.join(root, "song_data", "A", "B", "C")
    os.makedirs(song_dir)
    with open(os.path.join(song_dir, "TRABC1.json"), "w") as fh:
        fh.write('{\n "song_id": "S1"\n}\n{\n "song_id": "S2"\n}\n')
    split = files.read_log_files(spark, os.path.join(root, "log_data"))
    assert split.count() == 3
    numbered = records.scan_log_records(files.read_log_files(spark, os.path.join(root, "log_data"), numbered=True))
    assert [(r.line_no, r.raw) for r in numbered.orderBy("line_no").collect()] == [
        (1, '{"a":1}'), (2, '{"a":2}'), (3, '{"a":3}')
    ]
    docs = files.read_document_files(spark, os.path.join(root, "song_data"))
    objects = records.scan_song_documents(docs)
    assert sorted(json.loads(r.raw)["song_id"] for r in objects.collect()) == ["S1", "S2"]


def test_decimal_modes(spark):
    from starload.schemas import STAGING_SONGS
    from starload.sources.convert import coerce_types

    text = spark.createDataFrame(
        [(None, None, "152.9", "-90.9", None, None, None, None, "152.5", "2001")],
        ", ".join(f"{c} string" for c in STAGING_SONGS.names),
    )
    cut = coerce_types(text, STAGING_SONGS).first()
    rounded = coerce_types(text, STAGING_SONGS, decimals="round").first()
    assert (int(cut.artist_latitude), int(cut.artist_longitude), int(cut.duration), cut.year) == (152, -90, 152, 2001)
    assert (int(rounded.artist_latitude), int(rounded.artist_longitude), int(rounded.duration)) == (153, -91, 153)


def test_scan_records_in_both_framings(spark):
    root = tempfile.mkdtemp(prefix="starload-scan-")
    logs = os.path.join(root, "log_data", "2018", "11")
    docs = os.path.join(root, "song_data", "A", "B", "C")
    os.makedirs(logs)
    os.makedirs(docs)
    with open(os.path.join(logs, "2018-11-05-events.json"), "w") as fh:
        fh.write('{"a":1}\n\n{"a":2}\n')
    with open(os.path.join(docs, "TRABC2.json"), "w") as fh:
        fh.write('{\n "a": 1\n}\n{\n "a": 2\n}\n')
    lines = files.scan_records(spark, os.path.join(root, "log_data"), "lines")
    objects = files.scan_records(spark, os.path.join(root, "song_data"), "documents")
    assert sorted(r.raw for r in lines.collect()) == ['{"a":1}', '{"a":2}']
    assert sorted(json.loads(r.raw)["a"] for r in objects.collect()) == [1, 2]


def test_records_keep_all_but_the_blanks_around_them(spark):
    # Made-up lines; U+2028 ends a line for text patterns, but is no blank.
    lines = [" \t{}\x0b\f\r\n", "{} \u2028", "\xa0{} "]
    rows = spark.createDataFrame([(x,) for x in lines], "raw string").select(records.record_text("raw"))
    assert [r[0] for r in rows.collect()] == ["{}", "{} \u2028", "\xa0{}"]
