"""MongoDB sink. Requires the MongoDB Spark connector on the classpath."""

from pyspark.sql import DataFrame

FORMAT = "mongodb"


def upsert_documents(df: DataFrame, uri: str, collection: str) -> None:
    """Upsert rows by `_id` into the database specified by `uri`. Replays create no duplicates."""
    options = {
        "connection.uri": uri,
        "collection": collection,
        "operationType": "replace",
    }
    df.write.save(format=FORMAT, mode="append", **options)
