"""Document collection sink.

``refresh_collection`` replaces a document collection: it deletes every
document once, from the driver, then each partition inserts its rows in
batches of at most 100,000 documents through a client made on the executor.
Every document has both fields, with null written as null. A document id built
from both fields makes a retried partition overwrite rather than duplicate.

``write_json_collection`` is the offline form of the same sink: one JSON
document per line, explicit nulls, replacing the folder's content.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_DOCUMENTS = 100_000


def document_id(doc: dict) -> str:
    """Deterministic id of a document from all its fields."""
    text = json.dumps(doc, sort_keys=True, ensure_ascii=False, default=str)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()


def _batches(rows: Iterable, size: int):
    batch = []
    for row in rows:
        doc = row.asDict()
        doc["_id"] = document_id(doc)
        batch.append(doc)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def refresh_collection(df: DataFrame, collection_factory: Callable[[], object],
                       batch_size: int = BATCH_DOCUMENTS) -> None:
    """Delete all documents, then insert ``df``'s rows as documents.

    ``collection_factory`` returns an object with ``delete_many(filter)`` and
    ``insert_many(docs)`` (a MongoDB collection, for example); it is pickled
    to the executors, so it must build its client when called.
    """
    collection_factory().delete_many({})

    def insert_partition(rows):
        coll = collection_factory()
        for batch in _batches(rows, batch_size):
            _write_batch(coll, batch)

    df.foreachPartition(insert_partition)


def _write_batch(coll, batch: list[dict]) -> None:
    """Insert one batch. With a MongoDB collection each document is written as
    a replace-or-insert by its deterministic id, so a retried task rewrites the
    same documents instead of failing on, or duplicating, them."""
    try:
        from pymongo import ReplaceOne
    except ImportError:
        ReplaceOne = None
    if ReplaceOne is not None and hasattr(coll, "bulk_write"):
        coll.bulk_write([ReplaceOne({"_id": d["_id"]}, d, upsert=True) for d in batch],
                        ordered=False)
    else:
        coll.insert_many(batch)


def mongo_collection_factory(uri: str, database: str, collection: str) -> Callable[[], object]:
    """A factory of MongoDB collections (needs the pymongo package)."""
    def factory():
        from pymongo import MongoClient
        return MongoClient(uri)[database][collection]
    return factory


def write_json_collection(df: DataFrame, path: str) -> None:
    """Offline collection: replace the folder's documents with ``df``'s rows."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_collection(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
