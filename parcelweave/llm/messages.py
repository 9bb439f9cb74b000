"""Batch many small records into binary rows for shuffling, one per sender and receiver."""

import numpy as np
import pyarrow as pa

from parcelweave.functions import arrays

MESSAGE_SCHEMA = "receiver long, sender long, content binary"


def first_two_per_key_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first two entries per sorted key, enough to detect duplicates."""
    mask = np.ones(len(keys), bool)
    mask[2:] = keys[2:] != keys[:-2]
    return mask


def pack_messages(receivers: np.ndarray, sender: int, values: np.ndarray) -> pa.Table:
    """Pack consecutive ``values`` with the same receiver into one message."""
    run_starts = np.flatnonzero(arrays.run_start_mask(receivers))
    return pa.table(
        {
            "receiver": receivers[run_starts].astype(np.int64),
            "sender": np.full(len(run_starts), sender),
            "content": arrays.to_binary(values, np.append(run_starts, len(values))),
        }
    )


def unpack_messages(messages: pa.Table, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the values from all messages and the sender of each value."""
    values, offsets = arrays.from_binary(messages["content"], dtype)
    return values, np.repeat(messages["sender"].to_numpy(), np.diff(offsets))
