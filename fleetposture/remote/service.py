"""The compliance service, and sending it one request per row."""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetposture.remote.transport import Request, Transport, exchange
from fleetposture.session import SMALL_SPLIT_SETTINGS, unless_set
from fleetposture.storage import LONG_TEXT_WRITE_OPTIONS, materialize

log = logging.getLogger(__name__)

# Seconds to wait before the second and the third attempt.
RETRY_BACKOFF_SECONDS = (5, 15)

_REQUEST_COLUMNS = ("resource", "body", "context")
_OUTCOME_SCHEMA = pa.schema(
    {
        "last_status": pa.int32(),
        "reply": pa.string(),
        "attempts": pa.int32(),
        "wait_seconds": pa.int64(),
    }
)


@dataclass(frozen=True)
class ComplianceService:
    """Where records and lookups go, and how many requests of each kind the service takes at a time."""

    transport: Transport
    devices_path: str = "/devices"
    personnel_path: str = "/personnel/email:"
    push_concurrency: int = 10
    lookup_concurrency: int = 5
    retry_waits: Sequence[int] = RETRY_BACKOFF_SECONDS
    requests_per_task: int = 1_000
    max_waves: int = 16

    def waves_for(self, requests: int, concurrency: int) -> int:
        return max(
            1,
            min(
                self.max_waves,
                math.ceil(requests / (concurrency * self.requests_per_task)),
            ),
        )

    def call_in_waves(
        self, requests: DataFrame, method: str, path: str, concurrency: int
    ) -> Iterator[DataFrame]:
        """The outcomes of the stored ``requests``: ``last_status``, ``reply``, ``attempts`` and ``wait_seconds``.

        A row may have a ``resource``, which is URL-quoted and appended to ``path``, a ``body`` and a ``context``
        for the transport. Its other columns identify it and are returned with the outcome.

        Every action on a wave sends its requests, so store each wave once before taking the next. A wave has
        ``concurrency`` tasks that send one request at a time, about ``requests_per_task`` each. That is the most
        that a lost executor or a stopped run repeats, which is safe because lookups change nothing and records upsert.
        Storing a wave takes several jobs whatever its size, so beyond ``max_waves`` the waves get longer instead.
        """
        identity = [name for name in requests.columns if name not in _REQUEST_COLUMNS]
        waves = self.waves_for(requests.count(), concurrency)
        parts = [requests]
        if waves > 1:
            numbered = requests.withColumn("wave", pmod(F.hash(*identity), waves))
            with unless_set(requests.sparkSession, SMALL_SPLIT_SETTINGS):
                dealt = materialize(
                    numbered, "waves", "wave", **LONG_TEXT_WRITE_OPTIONS
                )
            parts = (
                dealt.where(col("wave") == wave).drop("wave") for wave in range(waves)
            )
        for number, part in enumerate(parts, 1):
            log.info("%s %s: wave %d of %d", method, path, number, waves)
            yield self._call_each(
                part.repartition(concurrency, xxhash64(*identity)),
                method,
                path,
                identity,
            )

    def _call_each(
        self, requests: DataFrame, method: str, path: str, kept: list[str]
    ) -> DataFrame:
        transport = self.transport
        retry_waits = self.retry_waits
        sent = [name for name in requests.columns if name not in kept]

        def call(
            resource: str = "", body: str | None = None, context: object = None
        ) -> dict[str, object]:
            request = Request(method, path + quote(resource, safe=""), body, context)
            reply, waits = exchange(transport, request, retry_waits)
            return dict(
                zip(
                    _OUTCOME_SCHEMA.names,
                    (reply.status, reply.body, len(waits) + 1, sum(waits)),
                )
            )

        def call_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(transport):
                for batch in batches:
                    answers = [call(**row) for row in batch.select(sent).to_pylist()]
                    outcomes = pa.RecordBatch.from_pylist(answers, _OUTCOME_SCHEMA)
                    yield pa.record_batch(
                        batch.select(kept).columns + outcomes.columns,
                        kept + _OUTCOME_SCHEMA.names,
                    )

        schema = StructType(
            [
                *(requests.schema[name] for name in kept),
                *from_arrow_schema(_OUTCOME_SCHEMA),
            ]
        )
        return requests.mapInArrow(call_partition, schema)
