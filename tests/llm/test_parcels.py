import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from market_signals.llm.parcels import FAN_OUT, MESSAGE_SCHEMA, Network, decode_replies

ITEM_DTYPE = np.dtype([("key", np.uint64), ("value", np.int64)])


def make_items(buckets, values=0):
    items = np.zeros(len(buckets), ITEM_DTYPE)
    items["key"], items["value"] = np.sort(buckets).astype(np.uint64) << 32, values
    return items


@pytest.mark.parametrize(("fan_out", "hops"), [(23, 1), (5, 2), (3, 3)])
def test_groups_items_by_bucket_and_routes_replies_to_senders(spark, fan_out, hops):
    network = Network.of(23, fan_out)
    rng = np.random.default_rng(1)
    sizes = [0, 1, *rng.integers(2, 200, 21)]
    items_by_block = [
        make_items(rng.integers(1, 23, n), rng.integers(0, 999, n)) for n in sizes
    ]
    messages = pa.concat_tables(
        network.post(block, items) for block, items in enumerate(items_by_block)
    )

    def sum_other_values(items):
        return items["value"].sum() - items["value"]

    replies_df = network.ask(
        spark.createDataFrame(messages, MESSAGE_SCHEMA),
        sum_other_values,
        ITEM_DTYPE,
        np.int64,
    )
    replies = replies_df.toArrow()
    all_items = np.concatenate(items_by_block)
    assert network.hops == hops
    for block, items in enumerate(items_by_block):
        expected = [
            all_items["value"][all_items["key"] == key].sum() - value
            for key, value in items
        ]
        assert (
            list(decode_replies(replies.filter(pc.field("sender") == block), np.int64))
            == expected
        )


@pytest.mark.parametrize("size", [1, 205, 1025, 20_500, 2_050_000])
def test_messages_per_node_never_exceed_fan_out(size):
    network = Network.of(size)
    node = size - 1
    items = make_items(np.arange(size))
    for hop in range(1, network.hops + 1):
        messages = network.post(node, items, hop)
        assert len(messages) <= FAN_OUT and sum(messages["count"].to_pylist()) == len(
            items
        )
        node = messages["receiver"][0].as_py()
        items = items[: messages["count"][0].as_py()]
    assert (node, len(items)) == (0, 1)


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        Network.of(2, fan_out=1)
