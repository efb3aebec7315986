"""Distributed index of fixed-block anchors, and the messages that shards exchange with it.

Each shard packs its items into one *message* per bucket. With very many shards and buckets, those
messages would be tiny, and a passage present in every shard would skew its bucket. Messages are
therefore shuffled in two hops. A *relay* merges the messages of `fan` shards, deduplicates them,
and repartitions the items into `fan` finer buckets; replies take the reverse route. The fan-out is
the square root of the shard count, about 5,700 at 100 TB. It bounds both the number of messages per
shard and the number of copies of a passage in any one group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrays import lookup_sorted, run_start_mask, deduplicate_sorted
from shelfline.llm.texts import to_bytes_list, to_binary_array

TO_RELAYS, TO_BUCKETS = range(2)
MESSAGE_SCHEMA = "bucket long, sender long, indexed boolean, items binary"
#: A window hash, plus the sort order and source shard of a document that contains the window.
EXTENSION_DTYPE = np.dtype([("hash", "<u8"), ("order", "<i8"), ("origin", "<u4")])


@dataclass(frozen=True)
class Exchange:
    """Two-hop routing of messages to their buckets and back. Subclasses define the payload."""

    fan: int

    @classmethod
    def among(cls, num_shards: int) -> Self:
        return cls(math.isqrt(num_shards - 1) + 1)

    def replies(self, messages_df: DataFrame) -> DataFrame:
        """Run the exchange and return the reply messages for each `sender`."""
        routed_df = messages_df.withColumn("relay", F.expr(f"sender div {self.fan}"))
        relay_groups = routed_df.repartition("relay", "bucket").groupBy(
            "relay", "bucket"
        )
        merged_df = relay_groups.applyInArrow(
            lambda key, t: self.forward(t, key[0].as_py()), MESSAGE_SCHEMA
        )
        resolved_df = merged_df.groupBy("bucket").applyInArrow(
            lambda t: self.decide(t), MESSAGE_SCHEMA
        )
        replies_df = resolved_df.withColumn("coarse", F.expr(f"bucket div {self.fan}"))
        cogrouped = relay_groups.cogroup(replies_df.groupBy("sender", "coarse"))
        return cogrouped.applyInArrow(
            lambda requests, replies: self.answer(requests, replies), MESSAGE_SCHEMA
        )

    def final_buckets(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.fan**2 >> 32).view(np.int64)

    def span(self, hop: int) -> int:
        """Return the number of final buckets covered by one bucket at this hop."""
        return self.fan if hop == TO_RELAYS else 1


class ProbeResolver(Exchange):
    """Reports to each sender which of its keys match an indexed block that occurs more than once.

    A key combines a final bucket and a 32-bit fingerprint. Only the part of the key that cannot be
    derived from the message's bucket is serialized.
    """

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return self.final_buckets(hashes) << 32 | (hashes & 0xFFFFFFFF).view(np.int64)

    def send(
        self, keys: np.ndarray, indexed: np.ndarray, sender: int, hop: int = TO_RELAYS
    ) -> pa.Table:
        """Pack the distinct blocks and distinct probes. Duplicate blocks are sent as probes."""
        blocks = np.sort(keys[indexed])
        is_first = run_start_mask(blocks)
        probes = deduplicate_sorted(np.concatenate((keys[~indexed], blocks[~is_first])))
        messages = (
            self._pack(blocks[is_first], sender, hop, True),
            self._pack(probes, sender, hop),
        )
        return pa.concat_tables(messages)

    def receive(
        self, messages: pa.Table, hop: int = TO_RELAYS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack all keys, along with the index of the message row each came from."""
        items, rows = _unpack_messages(messages, np.dtype((np.uint8, self._width(hop))))
        local_keys = (
            np.pad(items, [(0, 0), (0, 8 - self._width(hop))]).view("<i8").ravel()
        )
        return (
            messages["bucket"].to_numpy()[rows] * (self.span(hop) << 32) + local_keys,
            rows,
        )

    def forward(self, messages: pa.Table, relay: int) -> pa.Table:
        keys, rows = self.receive(messages)
        return self.send(keys, messages["indexed"].to_numpy()[rows], relay, TO_BUCKETS)

    def decide(self, messages: pa.Table) -> pa.Table:
        fingerprints, rows = _unpack_messages(messages, np.dtype("<u4"))
        entries = np.sort(fingerprints.astype(np.uint64) << 32 | rows.astype(np.uint64))
        is_first = run_start_mask(entries >> 32)
        entries = entries[~(is_first & np.roll(is_first, -1))]
        fingerprints = (entries >> 32).astype("<u4")
        rows = entries.astype(np.uint32)
        matches = lookup_sorted(
            fingerprints[messages["indexed"].to_numpy()[rows]], fingerprints
        )[0]
        senders = messages["sender"].to_numpy()[rows[matches]]
        return _pack_messages(
            messages["bucket"][0].as_py(), senders, fingerprints[matches]
        )

    def answer(self, messages: pa.Table, replies: pa.Table) -> pa.Table:
        keys, rows = self.receive(messages)
        matches = lookup_sorted(np.sort(self.receive(replies, TO_BUCKETS)[0]), keys)[0]
        return self._pack(
            keys[matches], messages["sender"].to_numpy()[rows[matches]], TO_RELAYS
        )

    def _width(self, hop: int) -> int:
        return 4 + math.ceil((self.span(hop) - 1).bit_length() / 8)

    def _pack(
        self, keys: np.ndarray, senders, hop: int, indexed: bool = False
    ) -> pa.Table:
        buckets, local_keys = np.divmod(keys, self.span(hop) << 32)
        low_bytes = (
            local_keys.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : self._width(hop)]
        )
        return _pack_messages(buckets, senders, low_bytes, indexed)


class ExtensionResolver(Exchange):
    """Reports the earliest document containing a window to each sender that has a later copy."""

    def send(self, items: np.ndarray, sender: int, hop: int = TO_RELAYS) -> pa.Table:
        """Pack each distinct window with the first and last documents that contain it."""
        items = items[np.lexsort((items["order"], items["hash"]))]
        is_first = run_start_mask(items["hash"])
        first = items[is_first]
        last = items[np.roll(is_first, -1)]
        payload = np.concatenate((first, last[last["order"] > first["order"]]))
        return _pack_messages(
            self.final_buckets(payload["hash"]) // self.span(hop), sender, payload
        )

    def firsts(self, messages: pa.Table) -> np.ndarray:
        """Return the earliest item for each hash in the messages, sorted by hash."""
        items = _unpack_messages(messages, EXTENSION_DTYPE)[0]
        items = items[np.lexsort((items["order"], items["hash"]))]
        return items[run_start_mask(items["hash"])]

    def forward(self, messages: pa.Table, relay: int) -> pa.Table:
        return self.send(
            _unpack_messages(messages, EXTENSION_DTYPE)[0], relay, TO_BUCKETS
        )

    def decide(self, messages: pa.Table) -> pa.Table:
        return self.answer(messages, messages)

    def answer(self, messages: pa.Table, replies: pa.Table) -> pa.Table:
        (items, rows), earliest = _unpack_messages(
            messages, EXTENSION_DTYPE
        ), self.firsts(replies)
        matches, positions = lookup_sorted(earliest["hash"].copy(), items["hash"])
        is_later = items["order"][matches] > earliest["order"][positions]
        senders = messages["sender"].to_numpy()[rows[matches[is_later]]]
        return _pack_messages(
            messages["bucket"][0].as_py(), senders, earliest[positions[is_later]]
        )


def _pack_messages(
    buckets, senders, items: np.ndarray, indexed: bool = False
) -> pa.Table:
    """Pack items into one row per (bucket, sender). One of the two must be constant."""
    buckets, senders = (
        np.broadcast_to(np.int64(ids), len(items)) for ids in (buckets, senders)
    )
    order = np.argsort(buckets + senders, kind="stable")
    group_starts = np.flatnonzero(run_start_mask((buckets + senders)[order]))
    offsets = np.append(group_starts, len(items)) * items[:1].nbytes
    return pa.table(
        {
            "bucket": buckets[order[group_starts]],
            "sender": senders[order[group_starts]],
            "indexed": np.full(len(group_starts), indexed),
            "items": to_binary_array(items[order].tobytes(), offsets),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack all items, along with the index of the message row each came from."""
    payloads = to_bytes_list(messages["items"])
    item_counts = np.array(
        [len(payload) // dtype.itemsize for payload in payloads], np.int64
    )
    rows = np.repeat(np.arange(len(payloads), dtype=np.uint32), item_counts)
    return np.frombuffer(b"".join(payloads), dtype), rows
