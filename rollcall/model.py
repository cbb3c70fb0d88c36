"""Single source of truth for the person schema: its JSON leaf fields and the relational tables it is split into."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PERSONS_PER_ENVELOPE = 30

# Flattened column name and JSON path of each person leaf field, in the order the API sends them.
LEAF_PATHS = {
    "gender": "gender",
    "title": "name.title",
    "first_name": "name.first",
    "last_name": "name.last",
    "street_number": "location.street.number",
    "street_name": "location.street.name",
    "city": "location.city",
    "state": "location.state",
    "country": "location.country",
    "postcode": "location.postcode",
    "latitude": "location.coordinates.latitude",
    "longitude": "location.coordinates.longitude",
    "tz_offset": "location.timezone.offset",
    "tz_description": "location.timezone.description",
    "email": "email",
    "uuid": "login.uuid",
    "username": "login.username",
    "dob_date": "dob.date",
    "dob_age": "dob.age",
    "registered_date": "registered.date",
    "registered_age": "registered.age",
    "phone": "phone",
    "cell": "cell",
}
LEAVES = tuple(LEAF_PATHS)
INT_LEAVES = ("street_number", "postcode", "dob_age", "registered_age")
ADDRESS_LEAVES = (
    "street_number",
    "street_name",
    "city",
    "state",
    "country",
    "postcode",
)
ADDRESS_NUMBERS = ("street_number", "postcode")

# The string columns that follow the id in each relational table, with their maximum lengths in characters.
TABLE_LIMITS = {
    "users": {
        "gender": 10,
        "first_name": 100,
        "last_name": 100,
        "title": 50,
        "email": 255,
        "username": 100,
    },
    "addresses": {
        "street_name": 255,
        "street_number": 50,
        "city": 100,
        "state": 100,
        "country": 100,
        "postcode": 20,
    },
    "logins": {"username": 100},
    "contacts": {"phone": 50, "cell": 50},
}
TABLES = tuple(TABLE_LIMITS)
LEAF_LIMITS = {
    leaf: limit for limits in TABLE_LIMITS.values() for leaf, limit in limits.items()
}
RELATIONAL_LEAVES = tuple(LEAF_LIMITS)

# A message is identified by its partition and offset; a person by those plus its index in the envelope.
POSITION = ("msg_partition", "msg_offset")
LOG_ORDER = (*POSITION, "pos")
TIME_ORDER = ("msg_time", *LOG_ORDER)


def person_type(
    leaves: Iterable[str] = LEAVES, **type_overrides: DataType
) -> StructType:
    """Build the nested person schema, pruned to `leaves`, with `type_overrides` replacing the declared types.

    Spark does not prune JSON fields nested in an array, so readers list the leaf fields they need and the parser
    skips the rest.
    """
    types = {**dict.fromkeys(INT_LEAVES, IntegerType()), **type_overrides}
    schema = StructType()
    for leaf in leaves:
        *parents, key = LEAF_PATHS[leaf].split(".")
        struct = schema
        for parent in parents:
            if parent not in struct.names:
                struct.add(parent, StructType())
            struct = struct[parent].dataType
        struct.add(key, types.get(leaf, StringType()))
    return schema


def table_schema(table: str) -> StructType:
    """Build the schema of a relational table. Each string column stores its length limit as `max_length` metadata."""
    columns = [
        StructField(name, StringType(), metadata={"max_length": limit})
        for name, limit in TABLE_LIMITS[table].items()
    ]
    return StructType([StructField("id", LongType(), nullable=False), *columns])


DOCUMENT_SCHEMA = StructType(
    [StructField("document_id", StringType()), *person_type().fields]
)
