"""Plans that run each transformation between the topic and the stores in isolation, without writing to a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, expr, octet_length

from rollcall.functions import envelopes
from rollcall.functions.text import sha256_hex
from rollcall.jobs.quality import overlong_values
from rollcall.model import LOG_ORDER, POSITION, RELATIONAL_LEAVES, TABLE_LIMITS
from rollcall.operators import documents, persons, relational
from rollcall.operators.lines import bundle_lines
from rollcall.plans.scratch import new_topic
from rollcall.runtime import checkpoint
from rollcall.sources.export import Export


def topic_batch_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all messages in the topic with the seven columns of a Kafka source."""
    return new_topic(spark, Export(spark, folder)).read().drop("msg_headers")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message decoded as text, with its event time."""
    return persons.decode_messages(Export(spark, folder).read("topic_records"))


def json_lines_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and hash of the JSON Lines bundle for each partition and block of 100 offsets."""
    return bundle_lines(Export(spark, folder).read("topic_records")).select(
        "msg_partition",
        "block_start",
        "n_messages",
        octet_length("text").cast("bigint").alias("n_bytes"),
        sha256_hex("text").alias("text_sha256"),
    )


def parse_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each message and return its batch token and person count (null if the message is unparseable)."""
    parsed = persons.with_persons(Export(spark, folder).messages(), leaves=())
    batch_token = envelopes.extract_batch_token(persons.message_text())
    return parsed.select(
        *POSITION, batch_token.alias("batch"), array_size("persons").alias("n_persons")
    )


def explode_results(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each message's `results` into one row per element, with all 23 leaf fields."""
    return persons.topic_persons(Export(spark, folder).messages()).drop("msg_time")


def flatten_people(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the name, address and contact details of each person in the topic into 14 columns."""
    flattened = persons.topic_persons(
        Export(spark, folder).messages(), RELATIONAL_LEAVES
    )
    user_cols = ["gender", "title", "first_name AS first", "last_name AS last"]
    return flattened.selectExpr(
        *LOG_ORDER,
        *user_cols,
        *TABLE_LIMITS["addresses"],
        "email",
        "username",
        "phone",
        "cell"
    )


def _build_table_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    flattened = persons.topic_persons(
        Export(spark, folder).messages(), list(TABLE_LIMITS[table])
    )
    return relational.table_rows(flattened, table, *LOG_ORDER)


def users_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build each person's `users` row, before length validation and id assignment."""
    return _build_table_rows(spark, folder, "users")


def addresses_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build each person's `addresses` row. Addresses are not deduplicated."""
    return _build_table_rows(spark, folder, "addresses")


def logins_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build each person's `logins` row, which includes the username but not the uuid."""
    return _build_table_rows(spark, folder, "logins")


def contacts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build each person's `contacts` row."""
    return _build_table_rows(spark, folder, "contacts")


def int_to_varchar(spark: SparkSession, folder: str) -> DataFrame:
    """Cast street numbers and postcodes to their stored format: an integer string or null, never 12.0 or NaN."""
    numeric_cols = ["street_number", "postcode"]
    flattened = persons.topic_persons(Export(spark, folder).messages(), numeric_cols)
    return flattened.selectExpr(
        *LOG_ORDER, *relational.varchar_column_exprs(numeric_cols)
    )


def varchar_length_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values in the topic that exceed the length limit of their relational column."""
    return overlong_values(Export(spark, folder).messages())


def serial_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential ids to all person records in the topic in log order, starting at 1 like a serial key."""
    n_persons = envelopes.person_count(persons.message_text()).alias("n_persons")
    person_counts = checkpoint(
        Export(spark, folder).messages().select(*POSITION, n_persons)
    )
    first_ids = relational.assign_first_ids(person_counts.where("n_persons > 0")).rows
    exploded = first_ids.withColumn("pos", expr("explode(sequence(0, n_persons - 1))"))
    return exploded.selectExpr("first_id + pos AS id", *LOG_ORDER)


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each person's document id from the timestamp and position of the source message."""
    positions = persons.topic_persons(Export(spark, folder).messages(), leaves=())
    return positions.select(*LOG_ORDER, documents.document_id().alias("document_id"))


def person_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each person as a nested JSON document with no wrapper object, preserving null fields."""
    nested = documents.as_documents(
        persons.nested_persons(Export(spark, folder).messages())
    )
    return nested.select("document_id", documents.document_json().alias("json_value"))
