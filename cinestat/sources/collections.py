"""Collections of typed documents: fields keep their own types instead of becoming text.

A collection lives in a document store reached through any Spark data source, given by
``format`` and ``options``, or in a folder of Parquet files, which keep types as well. Store
connectors turn each column into a field of its own type: integers, a date at UTC midnight, a
list of strings. Readers name the types they expect, since stores hold dates as points in time and
leave out what is null.

Target addresses and options are never logged, since a connection address can carry credentials.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampType

from cinestat.session import unnamed_collection

#: Prefix of the session settings that name the collections.
STORE_CONF = "spark.cinestat.store"
#: Formats whose collections are folders of files.
FOLDER_FORMATS = ("parquet", "orc", "avro")


@dataclass(frozen=True)
class Collection:
    """Where a collection is; its address and options stay out of its printed form."""

    format: str = "parquet"
    target: str | None = field(default=None, repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)

    @property
    def in_folder(self) -> bool:
        return self.format in FOLDER_FORMATS


def configured_collection(spark: SparkSession, name: str) -> Collection:
    """The collection that the session settings name.

    Keys ``spark.cinestat.store.<name>.target``, ``.format`` (default ``parquet``) and ``.options_file``, a
    JSON file of connector options that only the job's account can read. A connection address belongs
    there: Spark writes its own settings to its event log in clear text. Without a target, a collection
    kept in a folder gets a new one under the shared folder that lasts as long as the session.
    """
    prefix = f"{STORE_CONF}.{name}."
    target = spark.conf.get(prefix + "target", None)
    fmt = spark.conf.get(prefix + "format", "parquet")
    options_file = spark.conf.get(prefix + "options_file", None)
    options = json.loads(spark.read.text(options_file, wholetext=True).first().value) if options_file else {}
    if target is None and fmt in FOLDER_FORMATS:
        target = unnamed_collection(spark, name)
    return Collection(fmt, target, options)


def _at_utc_midnight(day: Column) -> Column:
    """A date as the point in time a store keeps for it, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86_400))


def append_documents(rows: DataFrame, collection: Collection) -> None:
    """Append one document per row, a field per column, each with the column's type.

    Earlier documents stay and nothing assigns or checks an id, so writing twice stores twice.
    A folder keeps dates as they are; any other store gets them as UTC midnight.
    """
    if not collection.in_folder:
        rows = rows.select(
            *[
                (_at_utc_midnight(F.col(f.name)) if isinstance(f.dataType, DateType) else F.col(f.name)).alias(f.name)
                for f in rows.schema.fields
            ]
        )
    writer = rows.write.mode("append").format(collection.format).options(**collection.options)
    writer.save(collection.target) if collection.target else writer.save()


def read_collection(spark: SparkSession, collection: Collection, schema: StructType | str) -> DataFrame:
    """The documents of a collection as rows of ``schema``; a field that a document lacks is null.

    The stored types must be those of ``schema``, times standing for dates aside: a collection whose numbers
    or dates were stored as text is an error, not something to convert.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.format(collection.format).options(**collection.options)
    stored = reader.load(collection.target) if collection.target else reader.load()
    found = {f.name: f.dataType for f in stored.schema.fields}
    columns = []
    for f in schema.fields:
        kind = found.get(f.name)
        column = F.col(f"`{f.name}`")
        if kind is None:
            column = F.lit(None).cast(f.dataType)
        elif isinstance(f.dataType, DateType) and isinstance(kind, TimestampType):
            column = F.date_from_unix_date(F.floor(F.unix_seconds(column) / F.lit(86_400)).cast("int"))
        elif kind.simpleString() != f.dataType.simpleString():
            raise TypeError(f"field {f.name} is stored as {kind.simpleString()}, not as {f.dataType.simpleString()}")
        columns.append(column.alias(f.name))
    return stored.select(*columns)
