"""tidemark: keyed event-log and changelog-table jobs on Apache Spark.

The library turns topic logs exported in the column layout of Spark's Kafka
source (key, value, topic, partition, offset, timestamp, headers) into typed
records, and runs three families of jobs over them:

* low-stock alerts: every product update with stock below a threshold,
  flagged as a risk product;
* a masked purchase feed for fraud monitoring, re-keyed by user;
* a low-stock changelog table whose upserts and deletes are coalesced per
  key over a window of stream time (suppression).

Each job exists as a batch job and as a restartable Structured Streaming
query with the same results, plus operators for taking over from a stopped
consumer group (committed offsets and an exported table snapshot) and for
auditing the logs themselves.
"""

__all__ = ["session"]
