"""All-to-all request/response exchange of small items between blocks and buckets.

Items are NumPy records whose ``key`` holds the bucket id in its upper 32 bits. One row per item
would cost more than the item itself, so items are batched into compressed messages. However, one
message per block and bucket pair would make the row count quadratic in the input size. Each node
therefore has a bounded fan-out, and items reach their bucket in several hops, as in a butterfly
network: each hop replaces one digit of the sender id with that of the bucket id. Responses follow
the reverse route and need no keys, because they are in the same order as the items.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from market_signals.llm.deep_shallow import group_start_mask

FAN_OUT = 1024

MESSAGE_SCHEMA = "sender BIGINT, receiver BIGINT, count BIGINT, items BINARY"

_ROUTERS_PER_TASK = 4


@dataclass(frozen=True)
class Network:
    """Butterfly network of ``size`` blocks and buckets, with one base-``radix`` id digit per hop."""

    size: int
    radix: int
    hops: int

    @classmethod
    def of(cls, size: int, fan_out: int = FAN_OUT) -> "Network":
        """Build the network with the fewest hops and at most ``fan_out`` receivers per node."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        hops = next(hops for hops in count(1) if fan_out**hops >= size)
        return cls(size, next(radix for radix in count(1) if radix**hops >= size), hops)

    def by_station(self, df: DataFrame, node_col: str) -> GroupedData:
        """Group rows by node, repartitioning so each task handles a few nodes at any scale."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            min(parallelism, self.size), math.ceil(self.size / _ROUTERS_PER_TASK)
        )
        return df.repartition(n_partitions, node_col).groupBy(node_col)

    def post(self, sender: int, items: np.ndarray, hop: int = 1) -> pa.Table:
        """Build a node's outgoing messages for one hop. ``items`` must be sorted by bucket."""
        stride = self.radix ** (self.hops - hop)
        receivers = _bucket_ids(items) // stride * stride + sender % stride
        starts = np.flatnonzero(group_start_mask(receivers))
        payload_columns = _serialize_items(items, np.diff(starts, append=len(items)))
        senders = np.full(len(starts), sender)
        return pa.table(
            {"sender": senders, "receiver": receivers[starts], **payload_columns}
        )

    def ask(
        self,
        messages: DataFrame,
        handler: Callable[[np.ndarray], np.ndarray],
        item_dtype: np.dtype,
        response_dtype: type,
        hop: int = 1,
    ) -> DataFrame:
        """Replace each item with its response. ``handler`` gets all of a bucket's items at once."""
        received = self.by_station(messages, "receiver")

        def handle_requests(requests):
            return _build_replies(
                requests,
                handler(_deserialize_items(requests, item_dtype)).astype(
                    response_dtype
                ),
            )

        def forward_requests(requests):
            items = _deserialize_items(requests.sort_by("sender"), item_dtype)
            return self.post(
                requests["receiver"][0].as_py(),
                items[_argsort_by_bucket(items)],
                hop + 1,
            )

        def route_replies(requests, replies):
            requests = requests.sort_by("sender")
            order = _argsort_by_bucket(_deserialize_items(requests, item_dtype))
            responses = np.empty(len(order), response_dtype)
            responses[order] = decode_replies(replies, response_dtype)
            return _build_replies(requests, responses)

        if hop == self.hops:
            return received.applyInArrow(handle_requests, MESSAGE_SCHEMA)
        forwarded = received.applyInArrow(forward_requests, MESSAGE_SCHEMA)
        replies = self.ask(forwarded, handler, item_dtype, response_dtype, hop + 1)
        return received.cogroup(self.by_station(replies, "sender")).applyInArrow(
            route_replies, MESSAGE_SCHEMA
        )


def decode_replies(replies: pa.Table, response_dtype: type) -> np.ndarray:
    """Decode the responses to one sender's items, in the order the items were sent."""
    return _deserialize_items(replies.sort_by("receiver"), response_dtype)


def split_to_bytes(items: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return the raw bytes of the items between each pair of consecutive offsets."""
    buffer = items.tobytes()
    return [
        buffer[start:end]
        for start, end in pairwise((offsets * items.itemsize).tolist())
    ]


def _bucket_ids(items: np.ndarray) -> np.ndarray:
    return (items["key"] >> 32).astype(np.int64)


def _argsort_by_bucket(items: np.ndarray) -> np.ndarray:
    return np.argsort(_bucket_ids(items), kind="stable")


def _serialize_items(items: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
    """Batch items by ``counts`` into message columns, compressing payloads when it saves space."""
    codec = pa.Codec("zstd", 1)
    payloads = [
        min(raw, codec.compress(raw, asbytes=True), key=len) if len(raw) > 128 else raw
        for raw in split_to_bytes(items, np.append(0, np.cumsum(counts)))
    ]
    return {
        "count": pa.array(counts, pa.int64()),
        "items": pa.array(payloads, pa.binary()),
    }


def _deserialize_items(messages: pa.Table, dtype: np.dtype | type) -> np.ndarray:
    codec = pa.Codec("zstd")
    sizes = messages["count"].to_numpy() * np.dtype(dtype).itemsize
    buffers = [
        codec.decompress(payload, size) if len(payload) < size else payload
        for payload, size in zip(messages["items"].to_pylist(), sizes.tolist())
    ]
    return np.frombuffer(b"".join(buffers), dtype)


def _build_replies(requests: pa.Table, responses: np.ndarray) -> pa.Table:
    payload_columns = _serialize_items(responses, requests["count"].to_numpy())
    return pa.table(
        {
            "sender": requests["sender"],
            "receiver": requests["receiver"],
            **payload_columns,
        }
    )
