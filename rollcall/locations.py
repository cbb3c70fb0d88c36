"""Open a topic, tables or a collection by address. Anything other than a service URL is treated as a folder path."""

import os
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from rollcall.sinks.documents import Collection, FolderCollection, MongoCollection
from rollcall.sinks.jdbc import JdbcTables
from rollcall.sinks.tables import FolderTables, RelationalTables
from rollcall.sources.topic import FolderTopic, KafkaTopic, Topic

_JDBC_CREDENTIALS = {"user": "ROLLCALL_JDBC_USER", "password": "ROLLCALL_JDBC_PASSWORD"}


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a topic from a folder or from `kafka://host:9092,other:9092/name` (connector options go in the query)."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(spark, address)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError("a Kafka address has the form kafka://host:port/topic")
    return KafkaTopic(
        spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query))
    )


def open_tables(spark: SparkSession, address: str) -> RelationalTables:
    """Open tables from a folder or JDBC URL. Credentials come from the environment to stay off the command line."""
    if not address.startswith("jdbc:"):
        return FolderTables(spark, address)
    credentials = {
        option: os.environ[name]
        for option, name in _JDBC_CREDENTIALS.items()
        if name in os.environ
    }
    return JdbcTables(spark, address, credentials)


def open_collection(spark: SparkSession, address: str) -> Collection:
    """`mongodb://host:27017/database.collection`, or a folder."""
    url = urlsplit(address)
    if url.scheme not in ("mongodb", "mongodb+srv"):
        return FolderCollection(spark, address)
    database, _, collection = url.path.strip("/").partition(".")
    if not database or not collection:
        raise ValueError(
            "a MongoDB address has the form mongodb://host:port/database.collection"
        )
    return MongoCollection(spark, url._replace(path="/").geturl(), database, collection)
