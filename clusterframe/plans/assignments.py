"""A merge-on-read table of cluster assignments, with upserts for new and corrected connections.

A merge writes only the scored messages, as a delta version, so its cost does not depend on the
size of the table. A read scans the latest snapshot and subsequent deltas once, and keeps the latest
row per connection. Accumulated deltas are compacted into a new snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clusterframe.operators.ordering import latest_per_key
from clusterframe.plans.saved_model import RecordModel
from clusterframe.sources.schemas import MESSAGE_ORDER_COLS
from clusterframe.sources.versioned import VersionedFolder

_COLUMNS = ["conn_id", *MESSAGE_ORDER_COLS, "cluster_id", "dist2"]


class AssignmentTable:
    """Stores the latest (conn_id, received_at, msg_id, cluster_id, dist2) per connection."""

    def __init__(self, model: RecordModel, path: str, max_pending_merges: int = 16):
        self._model = model
        self._folder = VersionedFolder(model.clusters.sparkSession, path)
        self._max_pending_merges = max_pending_merges

    def create(self, archive: DataFrame) -> None:
        """Write the initial snapshot from the archive; any message supersedes an archived row."""
        null_message_cols = {
            "received_at": lit(None).cast("timestamp_ntz"),
            "msg_id": lit(None).cast("long"),
        }
        scored = self._model.assign(archive).withColumns(null_message_cols)
        self._folder.publish(full=scored.select(_COLUMNS))

    def merge(self, messages: DataFrame) -> None:
        """Upsert assignments by connection. Merges are idempotent and order-independent."""
        scored = self._model.assign(messages).select(_COLUMNS)
        self._folder.publish(
            changes=latest_per_key(scored, "conn_id", MESSAGE_ORDER_COLS),
            quarantine=self._model.rejects(messages),
        )
        if len(self._live_paths()[1]) > self._max_pending_merges:
            self.compact()

    def compact(self) -> None:
        """Compact the current snapshot and its deltas into a new snapshot."""
        self._folder.publish(full=self.read())

    def read(self) -> DataFrame:
        """Return the latest assignment for each connection."""
        snapshot_path, delta_paths = self._live_paths()
        reader = self._folder.spark.read
        snapshot = reader.parquet(snapshot_path)
        if not delta_paths:
            return snapshot
        deltas = reader.schema(snapshot.schema).parquet(*delta_paths)
        return latest_per_key(
            snapshot.unionByName(deltas), "conn_id", MESSAGE_ORDER_COLS
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their `reason`, deduplicated by `msg_id`."""
        return self._folder.read_all("quarantine").dropDuplicates(["msg_id"])

    def _live_paths(self) -> tuple[str, list[str]]:
        """Return the paths of the latest snapshot and the deltas written after it."""
        snapshots = self._folder.table_paths("full")
        if not snapshots:
            raise FileNotFoundError(f"{self._folder.root} holds no assignments yet")
        latest = max(snapshots)
        deltas = self._folder.table_paths("changes")
        return snapshots[latest], [
            path for version, path in deltas.items() if version > latest
        ]
