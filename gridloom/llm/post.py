"""Route many small messages between row groups by batching them into a few large Spark rows.

A sender's messages for one address are packed into one *envelope*. With very many receivers this
would still produce almost one envelope per message, so messages are then routed through *relays*.
Each relay serves a subset of the senders and receivers, and has about the load of one receiver.
Each sender and relay then emits only about ``sqrt(n_receivers)`` envelopes.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from gridloom.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    lengths_to_offsets,
    run_starts,
)

ENVELOPE_SCHEMA = "address long, headers binary, contents binary"
MAX_DIRECT_RECEIVERS = 4096


@dataclass(frozen=True)
class MessageRouter:
    """Routes tables of messages that consist of the ``header`` fields and a binary ``content``.

    ``sender`` and ``receiver`` are each a ``(header field name, cardinality)`` pair.
    """

    header: np.dtype
    sender: tuple[str, int]
    receiver: tuple[str, int]
    max_direct: int = MAX_DIRECT_RECEIVERS

    def send(self, messages: pa.Table) -> pa.Table:
        """Pack one sender's messages into rows matching ``ENVELOPE_SCHEMA``."""
        (sender_field, n_senders), (receiver_field, n_receivers) = (
            self.sender,
            self.receiver,
        )
        addresses = messages[receiver_field].to_numpy().astype(np.int64)
        if n_receivers > self.max_direct:
            fan_out = math.isqrt(n_receivers)
            senders_per_relay = math.ceil(n_senders * fan_out / n_receivers)
            relay_groups = (
                messages[sender_field].to_numpy().astype(np.int64) // senders_per_relay
            )
            addresses = relay_groups * fan_out + addresses % fan_out
        return self._sealed(messages, addresses)

    def deliver(self, envelopes: DataFrame) -> GroupedData:
        """Group all senders' envelopes by receiver, routing through relays if needed."""

        def relay(incoming: pa.Table) -> pa.Table:
            messages = self.open(incoming)
            return self._sealed(
                messages, messages[self.receiver[0]].to_numpy().astype(np.int64)
            )

        if self.receiver[1] > self.max_direct:
            envelopes = envelopes.groupBy("address").applyInArrow(
                relay, ENVELOPE_SCHEMA
            )
        return envelopes.groupBy("address")

    def open(self, envelopes: pa.Table) -> pa.Table:
        """Unpack envelopes into a table of messages."""
        headers = to_ragged_bytes(envelopes["headers"])[0].view(self._with_size)
        content = to_binary_array(
            to_ragged_bytes(envelopes["contents"])[0],
            lengths_to_offsets(headers["size"]),
        )
        fields = {name: headers[name].copy() for name in self.header.names}
        return pa.table(fields | {"content": content})

    @property
    def _with_size(self) -> np.dtype:
        return np.dtype([*self.header.descr, ("size", np.int32)])

    def _sealed(self, messages: pa.Table, addresses: np.ndarray) -> pa.Table:
        order = np.argsort(addresses, kind="stable")
        contents, offsets = to_ragged_bytes(messages["content"].take(order))
        fields = [messages[name].to_numpy()[order] for name in self.header.names]
        headers = np.asarray(
            np.rec.fromarrays([*fields, np.diff(offsets)], self._with_size)
        )
        boundaries = np.append(run_starts(addresses[order]), len(order))
        packed = to_binary_array(headers, boundaries), to_binary_array(
            contents, offsets[boundaries]
        )
        return pa.table(
            [np.unique(addresses), *packed], ["address", "headers", "contents"]
        )
