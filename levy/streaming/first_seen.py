"""The first row of every key over a stream that never forgets.

Keys seen so far are the state of a streaming query of its own, which removes
repeats and keeps its state in RocksDB on the executors.  A micro-batch thus
looks up the keys that it brings and never reads all keys again; the shared
checkpoint gets its changes only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from levy.operators.sinks import append, is_missing

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
#: How often the query looks for new rows while nobody waits for it.
POLL = "1 second"
#: State partitions for each task that can run at a time.  Each costs a fixed time in every micro-batch.
PARTITIONS_PER_CORE = 2


class FirstSeen:
    """Rows of ``schema`` whose ``key`` no earlier call of :meth:`add` brought, kept below ``root``.

    One writer at a time.  A null key is a key like others.  The state has
    ``PARTITIONS_PER_CORE`` partitions a core, at most
    ``spark.sql.shuffle.partitions``, as it is when the first row is added;
    their number stays.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self._query: StreamingQuery | None = None

    def _running(self) -> StreamingQuery:
        if self._query is None or not self._query.isActive:
            session = self.spark.newSession()
            for name, value in _STATE_SETTINGS.items():
                session.conf.set(name, value)
            most = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            cores = self.spark.sparkContext.defaultParallelism
            session.conf.set("spark.sql.shuffle.partitions", min(most, PARTITIONS_PER_CORE * cores))
            arrivals = session.readStream.schema(self.schema).parquet(f"{self.root}/arrivals")
            self._query = (
                arrivals.dropDuplicates([self.key])
                .writeStream.format("parquet")
                .option("path", f"{self.root}/first")
                .option("checkpointLocation", f"{self.root}/_checkpoint")
                .trigger(processingTime=POLL)
                .start()
            )
        return self._query

    def add(self, rows: DataFrame) -> None:
        """Take in ``rows``, which hold each key once, and wait until the new ones are stored.

        Adding the same rows again, as a retry does, changes nothing.
        """
        append(rows, f"{self.root}/arrivals")
        self._running().processAllAvailable()

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(f"{self.root}/first")
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], self.schema)

    def stop(self) -> None:
        """End the query; the next :meth:`add`, here or in another session, goes on from its checkpoint."""
        if self._query is not None:
            self._query.stop()
            self._query = None
