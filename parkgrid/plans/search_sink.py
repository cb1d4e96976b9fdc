"""The search index as a Spark sink, for batch writes and streams.

    register_search_sink(spark, lambda: http_transport("https://search.example"))
    documents.write.format("search_index").mode("append").save()
    documents.writeStream.format("search_index").option("checkpointLocation", folder).start()

Rows are (index_name, doc_id, document).  Every task sends its rows in bounded
bulk requests and fails if a request or an item is refused; Spark then retries
the task and, if that doesn't help, aborts the write.  Ids are stable, so
whatever is sent twice overwrites itself.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from parkgrid.plans.export import Transport, ensure_indexes, index_definitions, sent_requests

SINK_SCHEMA = "index_name string, doc_id string, document string"


@dataclass
class SentDocuments(WriterCommitMessage):
    """What one task sent."""

    documents: int
    indexes: frozenset[str]


def register_search_sink(
    spark: SparkSession,
    transport_factory: Callable[[], Transport],
    name: str = "search_index",
    definitions: dict[str, dict] | None = None,
    batch_size: int = 500,
) -> None:
    """Make ``name`` a format that delivers documents through ``transport_factory``.

    Missing indexes of ``definitions`` are created when a write begins.  A
    complete write ends with a refresh of the indexes it went to, which shows
    its documents to searches; an aborted one doesn't.  Only appending is
    supported: documents with an id that the index holds are replaced.
    """
    wanted = definitions or index_definitions()

    class Writing:
        def write(self, rows: Iterator[Row]) -> SentDocuments:
            indexes: set[str] = set()

            def lines() -> Iterator[dict]:
                for row in rows:
                    indexes.add(row.index_name)
                    where = {"_index": row.index_name, "_id": row.doc_id}
                    yield {"action_line": json.dumps({"index": where}), "source_line": row.document}

            sent = sum(documents for documents, _ in sent_requests(lines(), transport_factory(), batch_size))
            return SentDocuments(sent, frozenset(indexes))

        def _refresh(self, messages: list[SentDocuments | None]) -> None:
            send = transport_factory()
            for index in sorted({i for message in messages if message for i in message.indexes}):
                send("POST", f"/{index}/_refresh", "")

    class BatchWriter(Writing, DataSourceWriter):
        def commit(self, messages):
            self._refresh(messages)

    class StreamWriter(Writing, DataSourceStreamWriter):
        def commit(self, messages, batchId):
            self._refresh(messages)

    class SearchIndex(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def _check(self, schema: StructType, overwrite: bool) -> None:
            missing = {"index_name", "doc_id", "document"} - set(schema.fieldNames())
            if missing or overwrite:
                raise ValueError(f"documents need the columns {SINK_SCHEMA}; use mode append")
            ensure_indexes(transport_factory(), wanted)

        def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
            self._check(schema, overwrite)
            return BatchWriter()

        def streamWriter(self, schema: StructType, overwrite: bool) -> DataSourceStreamWriter:
            self._check(schema, False)
            return StreamWriter()

    spark.dataSource.register(SearchIndex)
