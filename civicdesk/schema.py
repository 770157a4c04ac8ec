"""Schemas for the source data, the store and the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "unique_key"
CREATED_DATE = "created_date"
CLOSED_DATE = "closed_date"
DUE_DATE = "due_date"
RESOLUTION_DATE = "resolution_action_updated_date"

# Service request columns, in source order.
SOURCE_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "incident_zip",
    "incident_address",
    "street_name",
    "cross_street_1",
    "cross_street_2",
    "intersection_street_1",
    "intersection_street_2",
    "address_type",
    "city",
    "landmark",
    "facility_type",
    "status",
    "due_date",
    "resolution_description",
    "resolution_action_updated_date",
    "community_board",
    "bbl",
    "borough",
    "x_coordinate_state_plane",
    "y_coordinate_state_plane",
    "open_data_channel_type",
    "park_facility_name",
    "park_borough",
    "vehicle_type",
    "taxi_company_borough",
    "taxi_pick_up_location",
    "bridge_highway_name",
    "bridge_highway_direction",
    "road_ramp",
    "bridge_highway_segment",
    "latitude",
    "longitude",
    "location",
)
COORDINATES = ("latitude", "longitude")
TEXT_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name not in COORDINATES)

# The store normalizes agency names into the agency lookup table.
STORE_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name != "agency_name")


def _build_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


SOURCE_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in COORDINATES else StringType())
        for name in SOURCE_COLUMNS
    ]
)
STORE_SCHEMA = StructType([SOURCE_SCHEMA[name] for name in STORE_COLUMNS])
AGENCY_SCHEMA = StructType(_build_fields(agency=StringType(), agency_name=StringType()))
RESPONSE_SCHEMA = StructType(
    _build_fields(
        response_id=LongType(),
        fetch_id=LongType(),
        page_no=IntegerType(),
        page_size=IntegerType(),
        fetched_at=TimestampNTZType(),
        http_status=IntegerType(),
        body=StringType(),
    )
)
RECORD_SCHEMA = StructType(
    _build_fields(response_id=LongType(), record_no=LongType()) + SOURCE_SCHEMA.fields
)

# Stored rows and agency names track the pull or download they came from, so that older,
# late-arriving data can't overwrite them.
TRACKED_STORE_SCHEMA = StructType(
    STORE_SCHEMA.fields
    + _build_fields(
        last_pulled_at=TimestampNTZType(), last_seq=LongType(), last_fetch_id=LongType()
    )
)
TRACKED_AGENCY_SCHEMA = StructType(
    AGENCY_SCHEMA.fields
    + _build_fields(named_at=TimestampNTZType(), last_fetch_id=LongType())
)
# Pulled rows with a null key are identified by pulled_at and seq, so none is quarantined twice.
KEYLESS_SCHEMA = StructType(
    _build_fields(
        store_version=IntegerType(), pulled_at=TimestampNTZType(), seq=LongType()
    )
    + SOURCE_SCHEMA.fields
)

INPUT_TABLES = {
    "source_requests": StructType(_build_fields(seq=LongType()) + SOURCE_SCHEMA.fields),
    "pulled_requests": StructType(
        _build_fields(seq=LongType(), pulled_at=TimestampNTZType())
        + SOURCE_SCHEMA.fields
    ),
    "csv_pages": RESPONSE_SCHEMA,
    "stored_requests": STORE_SCHEMA,
    "stored_agencies": AGENCY_SCHEMA,
    "board_populations": StructType(
        _build_fields(community_board=StringType(), population=LongType())
    ),
}
