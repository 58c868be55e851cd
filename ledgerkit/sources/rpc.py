"""JSON-RPC requests to a pool of blockchain nodes, sent from Spark tasks."""

from __future__ import annotations

import json
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

TIMEOUT_SECONDS = 30


def post_json(endpoint: str, body: str) -> str:
    """POST a JSON request and return the response body as text."""
    request = Request(endpoint, body.encode(), {"Content-Type": "application/json"})
    with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return response.read().decode(errors="replace")


@dataclass(frozen=True)
class NodePool:
    """Load-balances requests across ``endpoints``, failing over to the next one on each retry.

    At most ``tasks`` times ``concurrent_requests`` requests are in flight at once. Defaults to
    one task per cluster core.
    """

    endpoints: tuple[str, ...]
    concurrent_requests: int = 16
    tasks: int | None = None
    post: Callable[[str, str], str] = post_json

    def __call__(self, requests_df: DataFrame, attempt: int) -> DataFrame:
        """Add the ``payload`` of each request: its result, the error, or null for no response."""
        cloudpickle.register_pickle_by_value(sys.modules[__name__])

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Responses can be megabytes each, so use small chunks to limit memory usage.
            size = 4 * self.concurrent_requests
            with ThreadPoolExecutor(self.concurrent_requests) as pool:
                for chunk in (
                    b.slice(i, size) for b in batches for i in range(0, len(b), size)
                ):
                    bodies = pool.map(
                        lambda row: self._send(row, attempt), chunk.to_pylist()
                    )
                    yield chunk.append_column(
                        "body", pa.array(list(bodies), pa.string())
                    )

        num_tasks = (
            self.tasks or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        df = requests_df.repartition(num_tasks, "subject")
        responses_df = df.mapInArrow(
            send_requests, f"{requests_df.schema.toDDL()}, body string"
        )
        # A reverted contract call is final, so record it as an empty result.
        is_reverted = "source = 'calls' AND lower(body) LIKE '%execution reverted%'"
        result_expr = "from_json(body, 'result string').result"
        return responses_df.selectExpr(
            *requests_df.columns,
            "now() AS fetched_at",
            f"coalesce({result_expr}, if({is_reverted}, '0x', body)) AS payload",
        )

    def _send(self, request: Mapping[str, Any], attempt: int) -> str | None:
        endpoint_offset = zlib.crc32(request["subject"].encode()) + attempt
        try:
            method, params = _method_and_params(request)
            body = json.dumps(
                {"jsonrpc": "2.0", "id": 1, "method": method, "params": params}
            )
            return self.post(
                self.endpoints[endpoint_offset % len(self.endpoints)], body
            )
        except (OSError, HTTPException, ValueError):
            return None


def _method_and_params(request: Mapping[str, Any]) -> tuple[str, list]:
    if request["source"] == "blocks":
        return "eth_getBlockByNumber", [hex(int(request["subject"])), True]
    if request["source"] == "receipts":
        return "eth_getBlockReceipts", [hex(int(request["subject"]))]
    contract, _abi, _function, *arguments = request["subject"].split(" ")
    calldata = request["selector"] + "".join(map(_encode_argument, arguments))
    return "eth_call", [{"to": contract, "data": calldata}, "latest"]


def _encode_argument(text: str) -> str:
    """ABI-encode an address, integer or boolean as a 32-byte hex word."""
    number = int(text == "true") if text in ("true", "false") else int(text, 0)
    return f"{number % 2**256:064x}"
