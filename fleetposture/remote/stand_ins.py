"""In-process transports for dry-running a job without calling the real service. None of them sleeps."""

import json
import time
import uuid
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fleetposture.operators.input_order import top_n_per_key
from fleetposture.remote.transport import Reply, Request, Transport


class AcceptingReceiver(Transport):
    """Accepts every record without storing it."""

    def send(self, request: Request) -> Reply:
        return Reply(201)


class ReplayReceiver(Transport):
    """Replays the recorded replies in each request's context, and returns 404 once they are exhausted.

    A reply has an ``http_status``, null for a timeout, and may have ``retry_after`` and ``employment_status``.
    """

    def send(self, request: Request) -> Reply:
        if not request.context:
            return Reply(404)
        recorded = request.context.pop(0)
        if recorded["http_status"] is None:
            raise TimeoutError("timed out")
        body = (
            {"employmentStatus": recorded["employment_status"]}
            if "employment_status" in recorded
            else {}
        )
        return Reply(
            recorded["http_status"], json.dumps(body), recorded.get("retry_after")
        )

    def pause(self, seconds: int) -> None:
        """Do nothing: the caller tracks wait time, and a replay needs no delay."""


@dataclass
class StoringReceiver(Transport):
    """Stores full records in a shared ``folder`` and, like the real service, upserts on ``externalId``."""

    folder: str
    _journal: pa.NativeFile | None = field(default=None, init=False, repr=False)

    def send(self, request: Request) -> Reply:
        if self._journal is None:
            filesystem, folder = fs.FileSystem.from_uri(
                self.folder.replace("s3a://", "s3://", 1)
            )
            self._journal = filesystem.open_output_stream(
                f"{folder}/{uuid.uuid4().hex}.json"
            )
        self._journal.write(
            f'{{"record":{request.body},"received_at":{time.time_ns()}}}\n'.encode()
        )
        return Reply(201)

    def close(self) -> None:
        if self._journal is not None:
            self._journal.close()
            self._journal = None


def read_stored_records(
    spark: SparkSession, receiver: StoringReceiver, schema: str, *select_exprs: str
) -> DataFrame:
    """Return the latest stored record for each id. Pass ``select_exprs`` to avoid shuffling unneeded array columns.

    Lines truncated by a killed task were never accepted, and are skipped.
    """
    journal = spark.read.json(
        receiver.folder,
        f"record struct<{schema}>, received_at bigint",
        mode="DROPMALFORMED",
    )
    records = journal.select("record.*", "received_at")
    projected = records.selectExpr(
        *(select_exprs or records.columns[:-1]), "externalId AS _id", "received_at"
    )
    return top_n_per_key(projected, "_id", desc("received_at")).drop(
        "_id", "received_at"
    )


@dataclass
class InterruptingReceiver(Transport):
    """Fails the job when any task tries to forward more than ``after`` requests to ``receiver``."""

    MESSAGE = "The delivery was stopped on purpose"

    receiver: Transport
    after: int

    def send(self, request: Request) -> Reply:
        if self.after == 0:
            raise RuntimeError(self.MESSAGE)
        self.after -= 1
        return self.receiver.send(request)

    def close(self) -> None:
        self.receiver.close()
