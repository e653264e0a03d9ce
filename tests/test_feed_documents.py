"""JSON feed documents against a plain JSON parser, and reading them from files."""

from __future__ import annotations

import json
import math
from collections import Counter

from fleet_delay.sources import feed_documents


def _finite(value, whole: bool):
    try:
        number = float(value) if not isinstance(value, bool) and value is not None else None
    except ValueError:
        return None
    if number is None or not math.isfinite(number) or (whole and number != int(number)):
        return None
    return int(number) if whole else number


def _plain_rows(name: str, text: str) -> list[tuple] | None:
    """All fixed columns but the local time, or None for an unreadable text."""
    try:
        document = json.loads(text)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None

    def part(of, key: str):
        first, *rest = key.split("_")
        camel = first + "".join(word.capitalize() for word in rest)
        return of.get(key, of.get(camel)) if isinstance(of, dict) else None

    rows = []
    for element in part(document, "entity") or []:
        vehicle = part(element, "vehicle")
        if not isinstance(vehicle, dict) or part(element, "is_deleted") is True:
            continue
        trip, position, own = (part(vehicle, key) for key in ("trip", "position", "vehicle"))
        rows.append(
            (
                name,
                _finite(part(part(document, "header"), "timestamp"), True),
                part(element, "id"),
                *[part(trip, key) for key in ("trip_id", "route_id", "start_date", "schedule_relationship")],
                *[part(own, key) for key in ("id", "label")],
                *[_finite(part(position, key), False) for key in ("latitude", "longitude", "bearing", "speed")],
                _finite(part(vehicle, "current_stop_sequence"), True),
                part(vehicle, "stop_id"),
                part(vehicle, "current_status"),
                _finite(part(vehicle, "timestamp"), True),
            )
        )
    return rows


def _assert_parsed(parsed, texts: dict[str, str]) -> None:
    plain = {name: _plain_rows(name, text) for name, text in texts.items()}
    rows = parsed.collect()
    good = [row for row in rows if row["reason"] is None]
    columns = [c for c in feed_documents.DOCUMENT_PING_COLUMNS if c != "datetime"]
    assert Counter(tuple(row[c] for c in columns) for row in good) == Counter(
        row for own in plain.values() if own for row in own
    )
    unreadable = sorted(row["file_name"] for row in rows if row["reason"] is not None)
    assert unreadable == sorted(name for name, own in plain.items() if own is None)


def test_given_documents_parse_as_with_a_plain_parser(spark, medium_dir):
    table = spark.read.parquet(f"{medium_dir}/feed_documents.parquet")
    texts = {row["file_name"]: row["text"] for row in table.collect()}
    _assert_parsed(feed_documents.parse_feed_documents(table), texts)


# Made-up documents: complete ones, and deliberately corrupted ones.
COMPLETE = {
    "snake.json": '{"header": {"timestamp": 5}, "entity": [{"id": "a", "vehicle": {"stop_id": "1", "timestamp": 6}}]}',
    "camel.json": '\n{"entity": [{"id": "b", "isDeleted": false, "vehicle": {"stopId": "Zo\\u00eb", "timestamp": "7",'
    ' "currentStopSequence": "2.5", "position": {"speed": "NaN", "latitude": "41.5"}, "trip": null}},'
    ' {"id": "c", "isDeleted": true, "vehicle": {}}, {"id": "d", "alert": {}}, {"id": "e", "vehicle": {}}]}\n',
    "odd types.json": '{"entity": [{"id": "f", "vehicle": {"trip": "none", "position": [], "timestamp": true}}, 3, null]}',
    "no vehicles.json": '{"header": {}}',
    "empty list.json": '{"entity": []}',
}
CORRUPTED = {
    "empty.json": "",
    "blank.json": " \n",
    "cut.json": COMPLETE["snake.json"][:-2],
    "cut in the middle.json": COMPLETE["camel.json"][:90],
    "page.json": "<html><body>502</body></html>",
    "list.json": "[1]",
    "two.json": '{"entity": []}{"entity": []}',
    "closed twice.json": '{"entity": []}}',
}


def test_files_are_read_parsed_and_quarantined(spark, tmp_path):
    texts = {f"feed_12:30_{name}": text for name, text in (COMPLETE | CORRUPTED).items()}
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    (tmp_path / "notes.txt").write_text("no feed")
    files = feed_documents.read_feed_files(spark, str(tmp_path))
    assert {row["file_name"]: row["text"] for row in files.collect()} == texts
    _assert_parsed(feed_documents.parse_feed_documents(files), texts)
    pings, quarantined = feed_documents.ingest_feed_documents(files, str(tmp_path / "out"))
    assert pings.columns == [*feed_documents.DOCUMENT_PING_COLUMNS, "place"]
    assert [row["entity_id"] for row in pings.orderBy("file_name", "place").collect()] == ["b", "e", "f", "a"]
    reasons = {row["file_name"].removeprefix("feed_12:30_"): row["reason"] for row in quarantined.collect()}
    assert set(reasons) == set(CORRUPTED)
    assert {name for name, reason in reasons.items() if reason == "empty text"} == {"empty.json", "blank.json"}
