"""Declared schemas for every input table and file format.

Inputs are never schema-inferred: a declared ``StructType`` keeps column types
stable across files and lets the Parquet scan prune columns and push filters.
"""

from pyspark.sql import types as T

TAG = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
TAGS = T.ArrayType(TAG)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


ROAD_NODES = _struct(("node_id", T.LongType()), ("lat", T.DoubleType()), ("lon", T.DoubleType()),
                     ("x", T.DoubleType()), ("y", T.DoubleType()))

ROAD_LINKS = _struct(("link_id", T.LongType()), ("from_node", T.LongType()), ("to_node", T.LongType()),
                     ("length", T.DoubleType()), ("freespeed", T.DoubleType()),
                     ("capacity", T.DoubleType()), ("permlanes", T.DoubleType()),
                     ("oneway", T.IntegerType()), ("modes", T.StringType()),
                     ("way_id", T.LongType()), ("type", T.StringType()))

OSM_NODES = _struct(("node_id", T.LongType()), ("lat", T.DoubleType()), ("lon", T.DoubleType()),
                    ("tags", TAGS))

OSM_WAYS = _struct(("way_id", T.LongType()), ("node_ids", T.ArrayType(T.LongType())), ("tags", TAGS))

LOCATION_ENTRY = _struct(("date", T.StringType()), ("nodeID", T.DoubleType()), ("tick", T.StringType()))

LOCATION_HISTORY = _struct(
    ("uuid", T.StringType()),
    ("capabilities", _struct(("current_location", T.ArrayType(LOCATION_ENTRY)))))

PING_MESSAGES = _struct(("delivery_tag", T.LongType()), ("routing_key", T.StringType()),
                        ("body", T.StringType()), ("received_at", T.TimestampType()),
                        ("redelivered", T.BooleanType()))

TOPIC_RECORDS = _struct(("topic", T.StringType()), ("kafka_partition", T.IntegerType()),
                        ("kafka_offset", T.LongType()), ("record_key", T.StringType()),
                        ("record_value", T.StringType()), ("record_time", T.TimestampType()))

OD_TRIPS = _struct(("name", T.StringType()), ("origin", T.LongType()), ("destination", T.LongType()),
                   ("count", T.IntegerType()), ("start", T.LongType()), ("mode", T.StringType()))

CLOSURES = _struct(("type", T.StringType()), ("from_node", T.LongType()), ("to_node", T.LongType()),
                   ("start_tick", T.LongType()), ("duration", T.LongType()), ("slowdown", T.IntegerType()))

ARRIVAL_FIELDS = (("hour", T.IntegerType()), ("minute", T.IntegerType()), ("last_tick", T.LongType()),
                  ("type", T.StringType()), ("trip_id", T.StringType()), ("last_link", T.LongType()),
                  ("duration", T.LongType()), ("distance", T.DoubleType()))

ARRIVALS = _struct(("source_file", T.StringType()), *ARRIVAL_FIELDS)

DELIVERIES = _struct(("source_file", T.StringType()), ("measure_id", T.StringType()),
                     ("extract_time", T.TimestampType()), ("load_time", T.TimestampType()))

REGISTRY_RESOURCES = _struct(("uuid", T.StringType()), ("description", T.StringType()),
                             ("capabilities", T.ArrayType(T.StringType())), ("status", T.StringType()),
                             ("lat", T.DoubleType()), ("lon", T.DoubleType()),
                             ("created_at", T.TimestampType()))

TABLES = {
    "road_nodes": ROAD_NODES,
    "road_links": ROAD_LINKS,
    "osm_nodes": OSM_NODES,
    "osm_ways": OSM_WAYS,
    "location_history": LOCATION_HISTORY,
    "ping_messages": PING_MESSAGES,
    "topic_records": TOPIC_RECORDS,
    "od_trips": OD_TRIPS,
    "closures": CLOSURES,
    "arrivals": ARRIVALS,
    "deliveries": DELIVERIES,
    "registry_resources": REGISTRY_RESOURCES,
}

# Text file layouts exchanged with the simulator and the alert bridge.
# Headerless ';' CSV of one arrival per finished trip.
ARRIVAL_CSV = _struct(*ARRIVAL_FIELDS)
# Headerless ';' CSV delivery log: measure id, extract time, load time.
DELIVERY_CSV = _struct(("measure_id", T.StringType()), ("extract_time", T.TimestampType()),
                       ("load_time", T.TimestampType()))
# Headerless ';' CSV of per-vehicle trips fed to the simulator.
VEHICLE_TRIP_CSV = _struct(("name", T.StringType()), ("origin", T.LongType()), ("destination", T.LongType()),
                           ("link_origin", T.LongType()), ("count", T.IntegerType()), ("start", T.LongType()),
                           ("mode", T.StringType()), ("uuid", T.StringType()))
# Headerless ';' CSV of street events.
CLOSURE_CSV = CLOSURES
# Headed comma CSV of the threshold model, in file order.
MODEL_CSV = _struct(("mad", T.DoubleType()), ("upper_threshold", T.DoubleType()),
                    ("lower_threshold", T.DoubleType()), ("edgeId", T.LongType()))
# JSON payloads on the message topics, every field read as text first.
PING_JSON = _struct(("uuid", T.StringType()), ("tick", T.StringType()), ("nodeID", T.StringType()))
SPEED_JSON = _struct(("edge_id", T.StringType()), ("avg_speed", T.StringType()),
                     ("timestamp", T.StringType()), ("measure_id", T.StringType()))
ANOMALY_JSON = _struct(("edgeId", T.StringType()), ("timestamp", T.StringType()),
                       ("measure_id", T.StringType()))
# Location history as served by the platform: a document holding a resources array.
HISTORY_DOCUMENT = _struct(("resources", T.ArrayType(LOCATION_HISTORY)))
