"""Text formats exchanged with the simulator, the platform and the alert bridge.

Every reader declares its schema. XML uses Spark's built-in XML source, where
element attributes are columns prefixed with ``_``. Writers that must produce
one document (the network file) order rows explicitly and write a single text
file; everything else is written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schemas
from roadpulse.session import cut_lineage

_ATTR = "_"


def _xml_reader(spark: SparkSession, schema: T.StructType, row_tag: str):
    """XML reader for one element type; attribute values are kept exactly, spaces included."""
    return spark.read.schema(schema).option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false")

# Root element name the simulator's trip-matrix reader expects.
TRIP_MATRIX_ROOT = "scsimulator_matrix"


def _attrs(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(_ATTR + n, t) for n, t in fields])


def read_network_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Network ``node`` elements: node_id and either planar x, y or lat, lon attributes."""
    s = _attrs(("id", T.LongType()), ("x", T.DoubleType()), ("y", T.DoubleType()),
               ("lat", T.DoubleType()), ("lon", T.DoubleType()))
    df = _xml_reader(spark, s, "node").xml(path)
    return df.select(F.col("_id").alias("node_id"), F.col("_x").alias("x"), F.col("_y").alias("y"),
                     F.col("_lat").alias("lat"), F.col("_lon").alias("lon"))


def read_network_links(spark: SparkSession, path: str) -> DataFrame:
    """Network ``link`` elements with their attributes (``origid`` is the way id)."""
    s = _attrs(("id", T.LongType()), ("from", T.LongType()), ("to", T.LongType()), ("length", T.DoubleType()),
               ("freespeed", T.DoubleType()), ("capacity", T.DoubleType()), ("permlanes", T.DoubleType()),
               ("oneway", T.IntegerType()), ("modes", T.StringType()), ("origid", T.LongType()),
               ("type", T.StringType()))
    df = _xml_reader(spark, s, "link").xml(path)
    return df.select(F.col("_id").alias("link_id"), F.col("_from").alias("from_node"), F.col("_to").alias("to_node"),
                     F.col("_length").alias("length"), F.col("_freespeed").alias("freespeed"),
                     F.col("_capacity").alias("capacity"), F.col("_permlanes").alias("permlanes"),
                     F.col("_oneway").alias("oneway"), F.col("_modes").alias("modes"),
                     F.col("_origid").alias("way_id"), F.col("_type").alias("type"))


def read_osm(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, ways) of an OpenStreetMap XML extract, ways with ordered node refs and tags."""
    tag = T.StructType([T.StructField("_k", T.StringType()), T.StructField("_v", T.StringType())])
    node_s = T.StructType([T.StructField("_id", T.LongType()), T.StructField("_lat", T.DoubleType()),
                           T.StructField("_lon", T.DoubleType()), T.StructField("tag", T.ArrayType(tag))])
    way_s = T.StructType([T.StructField("_id", T.LongType()),
                          T.StructField("nd", T.ArrayType(T.StructType([T.StructField("_ref", T.LongType())]))),
                          T.StructField("tag", T.ArrayType(tag))])
    to_tags = F.transform(F.col("tag"), lambda t: F.struct(t["_k"].alias("k"), t["_v"].alias("v")))
    nodes = _xml_reader(spark, node_s, "node").xml(path).select(
        F.col("_id").alias("node_id"), F.col("_lat").alias("lat"), F.col("_lon").alias("lon"), to_tags.alias("tags"))
    ways = _xml_reader(spark, way_s, "way").xml(path).select(
        F.col("_id").alias("way_id"), F.transform(F.col("nd"), lambda n: n["_ref"]).alias("node_ids"),
        to_tags.alias("tags"))
    return nodes, ways


def read_od_trips(spark: SparkSession, path: str) -> DataFrame:
    """Survey ``trip`` elements."""
    s = _attrs(*[(f.name, f.dataType) for f in schemas.OD_TRIPS.fields])
    df = _xml_reader(spark, s, "trip").xml(path)
    return df.select(*[F.col(_ATTR + f.name).alias(f.name) for f in schemas.OD_TRIPS.fields])


def write_od_trips(trips: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Survey trips as ``trip`` elements under the simulator's trip-matrix root element.

    With ``partition_by`` each value gets its own folder holding one document.
    """
    cols = [F.col(c).alias(_ATTR + c) for c in ["name", "origin", "destination", "count", "start", "mode"]]
    if partition_by:
        df = trips.select(F.col(partition_by), *cols).repartition(partition_by)
        w = df.write.partitionBy(partition_by)
    else:
        w = trips.select(*cols).coalesce(1).write
    w.mode("overwrite").option("rootTag", TRIP_MATRIX_ROOT).option("rowTag", "trip").xml(path)


def read_location_history(spark: SparkSession, path: str) -> DataFrame:
    """Platform history documents (a ``resources`` array per document) as one row per vehicle document."""
    docs = spark.read.schema(schemas.HISTORY_DOCUMENT).option("multiLine", "true").json(path)
    return docs.select(F.inline("resources"))


def _read_semicolon(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("sep", ";").option("header", "false")
            .option("mode", "PERMISSIVE").csv(path))


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ';' arrival CSVs with the file each row came from (``source_file``)."""
    df = _read_semicolon(spark, path, schemas.ARRIVAL_CSV)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ';' delivery logs (measure id, extract time, load time) with ``source_file``."""
    df = _read_semicolon(spark, path, schemas.DELIVERY_CSV)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_closures(spark: SparkSession, path: str) -> DataFrame:
    return _read_semicolon(spark, path, schemas.CLOSURE_CSV)


def read_vehicle_trips(spark: SparkSession, path: str) -> DataFrame:
    return _read_semicolon(spark, path, schemas.VEHICLE_TRIP_CSV)


def write_delimited(df: DataFrame, path: str, columns: list[str]) -> None:
    """Headerless ';' CSV of ``columns`` in that order (closures, vehicle trips)."""
    df.select(*columns).write.mode("overwrite").option("sep", ";").option("header", "false").csv(path)


CLOSURE_FILE_COLUMNS = ["type", "from_node", "to_node", "start_tick", "duration", "slowdown"]
VEHICLE_TRIP_FILE_COLUMNS = ["name", "origin", "destination", "link_origin", "count", "start", "mode", "uuid"]


def write_model(model: DataFrame, path: str) -> None:
    """The threshold model as a headed CSV: mad, upper_threshold, lower_threshold, edgeId.

    Replaces any earlier model at ``path``.
    """
    (model.select("mad", "upper_threshold", "lower_threshold", F.col("link_id").alias("edgeId"))
     .write.mode("overwrite").option("header", "true").csv(path))


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a model CSV back, in file column order, as link_id, mad and the two thresholds."""
    df = spark.read.schema(schemas.MODEL_CSV).option("header", "true").csv(path)
    return df.select(F.col("edgeId").alias("link_id"), "mad", "lower_threshold", "upper_threshold")


def write_sorted_ids(ids: DataFrame, column: str, path: str) -> None:
    """One id per line, ascending, no header; range partitioning keeps part files in order."""
    ids.select(F.col(column).cast("string").alias("value")).distinct() \
       .orderBy(F.col("value").cast("bigint")).write.mode("overwrite").text(path)


def write_network(nodes: DataFrame, links: DataFrame, path: str) -> None:
    """One network document: a ``nodes`` section (id, lat, lon) then a ``links`` section.

    Lines carry a section and an order key. They are formatted and sorted in
    parallel and stored in that order; the task that writes the document copies
    finished lines only.
    """
    node_line = F.format_string('    <node id="%d" lat="%s" lon="%s"/>', F.col("node_id"),
                                F.col("lat").cast("string"), F.col("lon").cast("string"))
    link_line = F.format_string(
        '    <link id="%d" from="%d" to="%d" length="%s" freespeed="%s" capacity="%s" oneway="%d" '
        'modes="%s" origid="%d" type="%s"/>',
        F.col("link_id"), F.col("from_node"), F.col("to_node"), F.col("length").cast("string"),
        F.col("freespeed").cast("string"), F.col("capacity").cast("string"), F.col("oneway"), F.col("modes"),
        F.col("way_id"), F.col("type"))
    spark = nodes.sparkSession
    frame = spark.createDataFrame(
        [(0, 0, '<?xml version="1.0" encoding="UTF-8"?>'), (0, 1, "<network>"), (1, 0, "  <nodes>"),
         (3, 0, "  </nodes>"), (4, 0, "  <links>"), (6, 0, "  </links>"), (7, 0, "</network>")],
        "section int, key long, value string")
    body = (nodes.select(F.lit(2).alias("section"), F.col("node_id").alias("key"), node_line.alias("value"))
            .unionByName(links.select(F.lit(5).alias("section"), F.col("link_id").alias("key"),
                                      link_line.alias("value"))))
    doc = cut_lineage(frame.unionByName(body).orderBy("section", "key"))
    doc.coalesce(1).select("value").write.mode("overwrite").text(path)
