"""Real-time feed documents in JSON files, one document per file.

A document has a header and a list of entities, most of them vehicles.  Keys are
written either as ``stop_id`` or as ``stopId``, and numbers may be quoted.  Texts are
parsed once, into Spark's variant type, and every field is then read by path with
the declared type, so a missing or oddly typed part gives nulls instead of failing
the document.  Texts that are not one complete JSON object are set apart.
"""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_delay.functions.timestamps import local_wall_clock
from fleet_delay.functions.values import finite_number, whole_number
from fleet_delay.schema import DEFAULT_TZ
from fleet_delay.sources.tables import file_name, list_files, names_with_colons

# Output column: (path within an element of the entity list, type).
ENTITY_FIELDS = {
    "entity_id": (("id",), "string"),
    "trip_id": (("vehicle", "trip", "trip_id"), "string"),
    "route_id": (("vehicle", "trip", "route_id"), "string"),
    "start_date": (("vehicle", "trip", "start_date"), "string"),
    "schedule_relationship": (("vehicle", "trip", "schedule_relationship"), "string"),
    "vehicle_id": (("vehicle", "vehicle", "id"), "string"),
    "vehicle_label": (("vehicle", "vehicle", "label"), "string"),
    "latitude": (("vehicle", "position", "latitude"), "double"),
    "longitude": (("vehicle", "position", "longitude"), "double"),
    "bearing": (("vehicle", "position", "bearing"), "double"),
    "speed": (("vehicle", "position", "speed"), "double"),
    "current_stop_sequence": (("vehicle", "current_stop_sequence"), "bigint"),
    "stop_id": (("vehicle", "stop_id"), "string"),
    "current_status": (("vehicle", "current_status"), "string"),
    "timestamp": (("vehicle", "timestamp"), "bigint"),
}
DOCUMENT_PING_COLUMNS = ("file_name", "header_timestamp", *ENTITY_FIELDS, "datetime")

# Stands after the document while it is parsed: only a complete text leaves it readable.
_END = "end_of_document"


def read_feed_files(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """``file_name`` and whole ``text`` of every feed file in a folder, empty files included."""
    files = names_with_colons(spark.read.format("binaryFile"), path).option("pathGlobFilter", glob).load(path)
    texts = files.select(file_name().alias("file_name"), F.decode(F.col("content"), "UTF-8").alias("text"))
    # Spark leaves out files without a single byte.
    names = [found.rsplit("/", 1)[-1] for found, length, _ in list_files(spark, path) if length == 0]
    empty = [(name, "") for name in names if fnmatchcase(name, glob)]
    return texts.unionByName(spark.createDataFrame(empty, texts.schema)) if empty else texts


def _camel(key: str) -> str:
    first, *rest = key.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _at(value: str, path: tuple[str, ...], kind: str) -> Column:
    """The value at a path whose keys are written in either style; null where it has another type."""
    spellings = dict.fromkeys([".".join(path), ".".join(map(_camel, path))])
    text_type = "string" if kind in ("double", "bigint") else kind
    found = F.coalesce(*[F.try_variant_get(F.col(value), f"$.{p}", text_type) for p in spellings])
    return {"double": finite_number, "bigint": whole_number}.get(kind, lambda c: c)(found)


def parse_feed_documents(files: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per vehicle of every document, and one with a ``reason`` per unreadable text.

    ``files`` hold ``file_name`` and ``text``.  ``place`` counts the elements of the
    entity list from 0.  Elements without a vehicle object and deleted ones give no
    row; repeats stay.  A complete document without vehicles gives no rows.  A text
    that is empty, cut off, followed by anything else or no JSON object gives a
    single row that has only ``file_name`` and ``reason``, as does one that repeats
    a key within an object.
    """
    wrapped = F.concat(F.lit('{"document":'), F.col("text"), F.lit(f',"{_END}":1}}'))
    parsed = files.select("file_name", "text", F.try_parse_json(wrapped).alias("_all"))
    complete = F.try_variant_get("_all", f"$.{_END}", "int").isNotNull() & (
        F.try_variant_get("_all", "$.document", "map<string,variant>").isNotNull()
    )
    empty = ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    reason = F.when(empty, F.lit("empty text")).when(
        ~F.coalesce(complete, F.lit(False)), F.lit("not one complete JSON object")
    )
    entities = F.try_variant_get("_all", "$.document.entity", "array<variant>")
    nothing = F.array(F.lit(None).cast("variant"))
    elements = parsed.select(
        "file_name",
        reason.alias("reason"),
        _at("_all", ("document", "header", "timestamp"), "bigint").alias("header_timestamp"),
        F.posexplode(F.when(reason.isNotNull(), nothing).otherwise(entities)).alias("place", "_entity"),
    )
    is_vehicle = F.try_variant_get("_entity", "$.vehicle", "map<string,variant>").isNotNull()
    deleted = F.coalesce(_at("_entity", ("is_deleted",), "boolean"), F.lit(False))
    fields = {name: _at("_entity", path, kind) for name, (path, kind) in ENTITY_FIELDS.items()}
    rows = elements.where(F.col("reason").isNotNull() | (is_vehicle & ~deleted)).select(
        "file_name", "header_timestamp", "place", "reason", *[value.alias(name) for name, value in fields.items()]
    )
    return rows.withColumn("datetime", local_wall_clock("timestamp", tz)).select(
        *DOCUMENT_PING_COLUMNS, "place", "reason"
    )


def ingest_feed_documents(files: DataFrame, out_dir: str, tz: str = DEFAULT_TZ) -> tuple[DataFrame, DataFrame]:
    """Parse feed documents and write them; returns the ping table and the quarantined files.

    Texts are parsed once: both tables come from one write, split by folder.
    """
    spark = files.sparkSession
    rows = parse_feed_documents(files, tz)
    table = F.when(F.col("reason").isNull(), F.lit("pings")).otherwise(F.lit("quarantine"))
    rows.withColumn("table", table).write.partitionBy("table").parquet(out_dir)
    stored = spark.read.schema(f"{_ddl(rows)}, table string").parquet(out_dir)
    pings = stored.where("table = 'pings'").select(*DOCUMENT_PING_COLUMNS, "place")
    return pings, stored.where("table = 'quarantine'").select("file_name", "reason")


def _ddl(frame: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in frame.schema.fields)
