"""Exchange values between numbered groups, batched into a few large rows.

A *packet* holds everything one group sends to another. With n groups there are up to n * n
packets, so as n grows each shrinks to a single value. Groups can instead form a square grid, where
each value is routed through a *relay* in its sender's column and its receiver's row. Values are
then shuffled twice, but each group sends only as many packets as the grid has rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.group import GroupedData

from tillbook.llm.groups import group_round_robin

# Names and types of equal-length columns that are sent together. Values may be numeric, or
# `bytes` containing no newline.
PayloadSchema = Mapping[str, type]


@dataclass(frozen=True)
class PacketRouter:
    """Routes packets between `stations` groups via a grid of width `side`, or directly if 1."""

    stations: int
    side: int = 1

    def schema(self, *payload_schemas: PayloadSchema) -> str:
        names = [
            "via",
            *(name for payload_schema in payload_schemas for name in payload_schema),
        ]
        return ", ".join(
            ["sender int", "receiver int", *(f"{name} binary" for name in names)]
        )

    def pack(
        self, sender: int, receivers: np.ndarray | int, **values: np.ndarray
    ) -> pa.Table:
        """Serialise `values` into packets routed to their receivers."""
        receivers = np.broadcast_to(
            receivers, next(iter(values.values())).shape
        ).astype(np.int64)
        rows, columns = np.divmod(receivers, self.side)
        return self._packets(
            sender, rows * self.side + sender % self.side, columns, values
        )

    def deliver(
        self, packets: DataFrame, *payload_schemas: PayloadSchema
    ) -> GroupedData:
        """Group packets by their final receiver, relaying them first if needed."""
        if self.side > 1:
            packets = group_round_robin(
                packets, "receiver", self.stations
            ).applyInArrow(
                lambda received: self._relay(received, payload_schemas),
                self.schema(*payload_schemas),
            )
        return group_round_robin(packets, "receiver", self.stations)

    def unpack(
        self, packets: pa.Table, payload_schema: PayloadSchema
    ) -> tuple[np.ndarray, ...]:
        """Return each value's original sender, followed by the columns in `payload_schema`."""
        senders, via, values = self._opened(packets, payload_schema)
        return (
            via * self.side + senders % self.side if self.side > 1 else senders
        ), *values.values()

    def _relay(
        self, packets: pa.Table, payload_schemas: Sequence[PayloadSchema]
    ) -> pa.Table:
        """Forward values, changing `via` from the receiver's column to the sender's row."""
        relay = packets["receiver"][0].as_py()
        forwarded = []
        for payload_schema in payload_schemas:
            senders, columns, values = self._opened(packets, payload_schema)
            receivers = relay - relay % self.side + columns
            forwarded.append(
                self._packets(relay, receivers, senders // self.side, values)
            )
        return pa.concat_tables(forwarded, promote_options="default")

    def _packets(
        self,
        sender: int,
        receivers: np.ndarray,
        via: np.ndarray,
        values: Mapping[str, np.ndarray],
    ) -> pa.Table:
        order = np.argsort(receivers, kind="stable")
        starts = np.flatnonzero(np.diff(receivers[order], prepend=-1))
        columns = {
            "sender": np.full(len(starts), sender, np.int32),
            "receiver": receivers[order[starts]].astype(np.int32),
            "via": pa.nulls(len(starts), pa.binary()),
        }
        routes = {"via": via.astype(np.uint16)} if self.side > 1 else {}
        for name, array in (routes | values).items():
            columns[name] = _pack_binary_slices(
                array[order], np.append(starts, len(order))
            )
        return pa.table(columns)

    def _opened(
        self, packets: pa.Table, payload_schema: PayloadSchema
    ) -> tuple[np.ndarray, np.ndarray, dict]:
        """Deserialise one payload into per-value packet senders, `via` values and columns."""
        first_field = next(iter(payload_schema))
        matching = packets.filter(packets[first_field].is_valid())

        def decode_column(name: str, dtype: type) -> np.ndarray:
            joined = b"".join(matching[name].drop_null().to_pylist())
            if dtype is bytes:
                return np.array(joined.split(b"\n")[:-1], object)
            return np.frombuffer(joined, dtype)

        counts = (
            pc.binary_length(matching[first_field]).to_numpy()
            // np.dtype(payload_schema[first_field]).itemsize
        )
        values = {
            name: decode_column(name, dtype) for name, dtype in payload_schema.items()
        }
        via = decode_column("via", np.uint16).astype(np.int32)
        return np.repeat(matching["sender"].to_numpy(), counts), via, values


def _pack_binary_slices(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Serialise each slice of `values` between consecutive `boundaries` into one binary value."""
    if values.dtype == object:
        lines = (
            b"\n".join(values[start:end]) + b"\n" for start, end in pairwise(boundaries)
        )
        return pa.array(lines, pa.binary())
    offsets = (boundaries * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
