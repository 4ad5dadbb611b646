"""Declared schemas: staged trips, the trip fact's contract and event payloads."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)

# Money columns of a staged trip, in staged column order.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
]

# The staged (conformed) trip shared by the yellow and green feeds.
STAGED_TRIP = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.FloatType()),
        T.StructField("trip_type", T.IntegerType()),
        *[T.StructField(c, MONEY) for c in MONEY_COLUMNS],
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)

# The trip fact's declared contract: 27 columns, names and types, in order.
FCT_TRIPS_CONTRACT = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("pickup_zone", T.StringType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("dropoff_borough", T.StringType()),
        T.StructField("dropoff_zone", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.FloatType()),
        T.StructField("trip_type", T.IntegerType()),
        T.StructField("trip_duration_minutes", T.LongType()),
        *[T.StructField(c, MONEY) for c in MONEY_COLUMNS],
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("payment_type_description", T.StringType()),
    ]
)

# Ride topic message: pickup instant as epoch milliseconds.
RIDE_EVENT = T.StructType(
    [
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("tpep_pickup_datetime", T.LongType()),
    ]
)

# Green-trip topic message: both time encodings (epoch ms and wall-clock text).
GREEN_EVENT = T.StructType(
    [
        T.StructField("lpep_pickup_datetime", T.LongType()),
        T.StructField("lpep_dropoff_datetime", T.LongType()),
        T.StructField("string_lpep_pickup_datetime", T.StringType()),
        T.StructField("string_lpep_dropoff_datetime", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

# Landed topic message, as a broker or a landing job stores it.
MESSAGE = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

# One record of the paged REST trip feed, keys exactly as the feed sends them.
REST_TRIP_RECORD = T.StructType(
    [
        T.StructField("vendor_name", T.StringType()),
        T.StructField("Trip_Pickup_DateTime", T.StringType()),
        T.StructField("Trip_Dropoff_DateTime", T.StringType()),
        T.StructField("Passenger_Count", T.LongType()),
        T.StructField("Trip_Distance", T.DoubleType()),
        T.StructField(
            "start",
            T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]),
        ),
        T.StructField(
            "end",
            T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]),
        ),
        T.StructField("Rate_Code", T.StringType()),
        T.StructField("Payment_Type", T.StringType()),
        T.StructField("Fare_Amt", T.DoubleType()),
        T.StructField("surcharge", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("Tip_Amt", T.DoubleType()),
        T.StructField("Tolls_Amt", T.DoubleType()),
        T.StructField("Total_Amt", T.DoubleType()),
        T.StructField(
            "fees",
            T.ArrayType(
                T.StructType([T.StructField("kind", T.StringType()), T.StructField("amt", T.DoubleType())])
            ),
        ),
    ]
)

# A book record of the keyed books endpoint (the body maps the id to it).
BOOK_RECORD = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
        T.StructField("number_of_pages", T.LongType()),
        T.StructField("publish_date", T.StringType()),
    ]
)

# A player profile of the keyed players endpoint.
PLAYER_PROFILE = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("joined", T.LongType()),
    ]
)


def type_name(data_type: T.DataType) -> str:
    """Spark SQL name of a type, as used in contracts (``decimal(18,3)``)."""
    return data_type.simpleString()
