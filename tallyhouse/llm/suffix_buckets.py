"""Executor-side steps of ``repeated_passages``: partition, sort, and compare across boundaries.

Between steps, records are packed into one shuffle block per destination bucket. This is much
cheaper than one row per record and lets overlapping contexts be compressed together.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tallyhouse.llm.suffix_sorting import ByteSlices

SHUFFLE_BLOCK_SCHEMA = "bucket long, places binary, payload binary, repeats binary"
REPEATS_SCHEMA = "id_hash long, text_hash long, start long, end long"
# Field indices of a location (a row of ``places``): (id_hash, text_hash, start, end, anchor).
START, END, ANCHOR = 2, 3, 4
_PIECE_WINDOWS = 1 << 20
_POSITION_MASK = np.uint64((1 << 24) - 1)
# Tasks flush their buffered records when estimated memory use reaches this size.
_BATCH_BYTES = 48 << 20
_RECORD_BYTES = 300

Splitter = tuple[bytes, int, int]


@dataclass(frozen=True)
class AnchorSelector:
    """Selects one content-defined suffix, the anchor, in every window of ``length`` bytes.

    The anchor is the position of the eight-byte substring with the lowest hash (a minimizer), at
    least ``lead`` bytes before the end of the window. Identical windows have the same anchor
    offset, and adjacent windows usually share an anchor.
    """

    length: int

    @property
    def lead(self) -> int:
        return max(8, self.length // 8)

    def contexts(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, anchor)`` per anchor: the range of its windows and its position."""
        for offset in range(0, len(data) - self.length + 1, _PIECE_WINDOWS):
            anchors = offset + self._anchors(
                data[offset : offset + _PIECE_WINDOWS + self.length - 1]
            )
            run_starts = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
            ends = np.append(run_starts[1:], len(anchors)) + offset + self.length - 1
            yield from zip(
                (offset + run_starts).tolist(),
                ends.tolist(),
                anchors[run_starts].tolist(),
            )

    def _anchors(self, data: bytes) -> np.ndarray:
        n_positions = len(data) - self.lead + 1
        n_candidates = self.length - self.lead + 1
        keys = np.ndarray((n_positions,), "<u8", data, strides=(1,)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        keys = (keys ^ keys >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        keys = keys & ~_POSITION_MASK | np.arange(n_positions, dtype=np.uint64)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        return (keys & _POSITION_MASK).astype(np.int64)


@dataclass(frozen=True)
class SuffixRangePartitioner:
    """Range-partitions suffixes by sorted ``splitters``, breaking ties by document and position.

    Only suffixes that share their first ``lead`` bytes need to be co-located. When one splitter per
    bucket would be too many to broadcast, each range is therefore hash-partitioned on that prefix
    into ``fan_out`` buckets.
    """

    anchoring: AnchorSelector
    splitters: Sequence[Splitter]
    fan_out: int

    def bucket(self, suffix: bytes, id_hash: int, position: int) -> int:
        prefix_hash = (
            xxhash.xxh32_intdigest(suffix[: self.anchoring.lead])
            if self.fan_out > 1
            else 0
        )
        first_bucket = (
            bisect(self.splitters, (suffix, id_hash, position)) * self.fan_out
        )
        return first_bucket + prefix_hash % self.fan_out

    def bounds(self, bucket: int) -> list[bytes]:
        upper = bucket // self.fan_out
        return [
            splitter[0] for splitter in self.splitters[max(upper - 1, 0) : upper + 1]
        ]

    def __len__(self) -> int:
        return (len(self.splitters) + 1) * self.fan_out


def partition_suffixes(
    batches: Iterable[pa.RecordBatch], partitioner: SuffixRangePartitioner
) -> Iterator[pa.RecordBatch]:
    """Assign each anchor's context to a bucket, resolving duplicates within a task map-side."""
    first_seen, repeats, buffered_bytes = {}, [], 0
    for batch in batches:
        for id_hash, text_hash, text in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
        ):
            data = text.as_py()
            for start, end, anchor in partitioner.anchoring.contexts(data):
                location = (id_hash, text_hash, start, end, anchor)
                first_location = first_seen.setdefault(data[start:end], location)
                if first_location is not location:
                    repeats += (first_location, location)
                buffered_bytes += end - start + _RECORD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield _build_partitioned_batch(first_seen, repeats, partitioner)
                    first_seen, repeats, buffered_bytes = {}, [], 0
    if first_seen:
        yield _build_partitioned_batch(first_seen, repeats, partitioner)


def find_bucket_repeats(
    parcels: pa.Table, partitioner: SuffixRangePartitioner
) -> pa.Table:
    """Find repeats within a bucket and forward windows that may also occur in other buckets."""
    bucket = parcels["bucket"][0].as_py()
    length = partitioner.anchoring.length
    locations, data, known_repeats = _opened(parcels)
    bounds = partitioner.bounds(bucket)
    indices = np.arange(len(locations))

    left_lengths = locations[:, ANCHOR] - locations[:, START]
    suffix_lengths = np.append(
        locations[:, END] - locations[:, ANCHOR],
        np.fromiter(map(len, bounds), np.int64),
    )
    anchors = (
        np.cumsum(suffix_lengths + np.pad(left_lengths, (0, len(bounds))))
        - suffix_lengths
    )
    suffixes = ByteSlices(b"".join([data, *bounds]), anchors, suffix_lengths)
    reversed_prefixes = ByteSlices(
        data[::-1], len(data) - anchors[indices], left_lengths
    )
    new_repeats = _find_repeated_windows(
        locations, suffixes, reversed_prefixes, partitioner.anchoring
    )

    # A suffix's LCP with a splitter is an upper bound on its LCP with anything past that splitter.
    boundary_lcp = np.zeros(len(locations), np.int64)
    for bound_index in range(len(locations), len(suffix_lengths)):
        boundary_lcp = np.maximum(
            boundary_lcp,
            suffixes.common_prefix(indices, np.full(len(indices), bound_index)),
        )
    candidates = (
        (
            data[anchors[i] - left_lengths[i] : anchors[i] + boundary_lcp[i]],
            locations[i].tolist(),
        )
        for i in np.flatnonzero(left_lengths + boundary_lcp >= length)
    )
    repeats_batch = _pack_shuffle_blocks(
        {bucket: {}}, np.concatenate([known_repeats, new_repeats])
    )
    return pa.Table.from_batches(
        [repeats_batch, *_partition_windows_by_digest(candidates, partitioner)]
    )


def compare_boundaries(parcels: pa.Table) -> pa.Table:
    """Return the known repeats plus windows whose digest was received from multiple buckets."""
    locations, digests, known_repeats = _opened(parcels)
    _, digest_ids, counts = np.unique(
        np.frombuffer(digests, "S16"), return_inverse=True, return_counts=True
    )
    repeats = _merge_overlapping_ranges(
        np.concatenate([known_repeats, locations[counts[digest_ids] > 1]])
    )
    return pa.table(
        list(repeats.T[:4].copy()), ["id_hash", "text_hash", "start", "end"]
    )


def _find_repeated_windows(
    places: np.ndarray,
    suffixes: ByteSlices,
    reversed_prefixes: ByteSlices,
    selector: AnchorSelector,
) -> np.ndarray:
    """Return the byte range around each anchor covered by windows that also occur at another.

    A window starting ``offset`` bytes before its anchor is repeated if two anchors match for that
    many bytes backwards and for the rest of the window forwards, i.e. if they fall in the same run
    in both sort orders.
    """
    order = suffixes.sort(np.arange(len(places)))
    forward_lcp = suffixes.adjacent_prefixes(order)
    # Dropping suffixes whose first ``lead`` bytes are unique keeps runs of equal prefixes intact.
    has_shared_prefix = (
        np.maximum(forward_lcp, np.append(forward_lcp[1:], 0)) >= selector.lead
    )
    order = order[has_shared_prefix]
    forward_lcp = forward_lcp[has_shared_prefix]
    reverse_order = reversed_prefixes.sort(order)
    reverse_lcp = reversed_prefixes.adjacent_prefixes(reverse_order)
    reverse_rank = np.empty(len(places), np.int64)
    reverse_rank[reverse_order] = np.arange(len(order))
    reverse_rank = reverse_rank[order]

    min_offset = np.full(len(order), selector.length)
    max_offset = np.full(len(order), -1)
    for offset in range(selector.length - selector.lead + 1 if len(order) else 0):
        run_ids = (
            np.cumsum(forward_lcp < selector.length - offset) << 32
            | np.cumsum(reverse_lcp < offset)[reverse_rank]
        )
        run_order = np.argsort(run_ids, kind="stable")
        pair_starts = np.flatnonzero(np.diff(run_ids[run_order]) == 0)
        duplicates = run_order[np.append(pair_starts, pair_starts + 1)]
        min_offset[duplicates], max_offset[duplicates] = (
            np.minimum(min_offset[duplicates], offset),
            offset,
        )

    repeats = places[order]
    repeats[:, START] = repeats[:, ANCHOR] - max_offset
    repeats[:, END] = repeats[:, ANCHOR] - min_offset + selector.length
    return repeats[max_offset >= 0]


def _partition_windows_by_digest(
    texts: Iterable[tuple[bytes, list]], partitioner: SuffixRangePartitioner
) -> Iterator[pa.RecordBatch]:
    """Hash-partition windows by digest.

    Identical windows within a bucket are already marked as repeats, so one copy is enough.
    """
    length = partitioner.anchoring.length
    n_buckets = len(partitioner)
    records_by_bucket = defaultdict(dict)
    buffered_bytes = 0
    for text, (id_hash, text_hash, start, _, anchor) in dict(texts).items():
        for offset in range(len(text) - length + 1):
            digest = xxhash.xxh3_128_digest(text[offset : offset + length])
            location = (
                id_hash,
                text_hash,
                start + offset,
                start + offset + length,
                anchor,
            )
            records_by_bucket[int.from_bytes(digest[:8], "big") % n_buckets][
                digest
            ] = location
        buffered_bytes += _RECORD_BYTES * (len(text) - length + 1)
        if buffered_bytes >= _BATCH_BYTES:
            yield _pack_shuffle_blocks(records_by_bucket, _to_location_array([]))
            records_by_bucket = defaultdict(dict)
            buffered_bytes = 0
    if records_by_bucket:
        yield _pack_shuffle_blocks(records_by_bucket, _to_location_array([]))


def _build_partitioned_batch(
    first_seen: dict[bytes, tuple],
    repeats: list[tuple],
    partitioner: SuffixRangePartitioner,
) -> pa.RecordBatch:
    records_by_bucket = defaultdict(dict)
    for context, location in first_seen.items():
        suffix = context[location[ANCHOR] - location[START] :]
        records_by_bucket[partitioner.bucket(suffix, location[0], location[ANCHOR])][
            context
        ] = location
    return _pack_shuffle_blocks(records_by_bucket, _to_location_array(repeats))


def _to_location_array(rows: list[tuple]) -> np.ndarray:
    return np.array(rows, np.int64).reshape(-1, 5)


def _merge_overlapping_ranges(places: np.ndarray) -> np.ndarray:
    """Merge overlapping byte ranges within each document."""
    if not len(places):
        return places
    places = places[np.lexsort(places.T[START::-1])]
    doc_offsets = (
        np.append(0, np.cumsum((places[1:, :2] != places[:-1, :2]).any(axis=1))) << 32
    )
    max_end = np.maximum.accumulate(doc_offsets + places[:, END])
    run_starts = np.append(
        0, np.flatnonzero((doc_offsets + places[:, START])[1:] > max_end[:-1]) + 1
    )
    merged = places[run_starts]
    merged[:, END] = np.maximum.reduceat(places[:, END], run_starts)
    return merged


def _pack_shuffle_blocks(
    records_by_bucket: dict[int, dict[bytes, tuple]], repeats: np.ndarray
) -> pa.RecordBatch:
    """Serialize records into one compressed shuffle block per bucket.

    Known repeats can go to any bucket, so they are stored in the first block.
    """
    compress = zstandard.ZstdCompressor(level=3).compress
    locations = [
        compress(_to_location_array(list(records.values())).T.tobytes())
        for records in records_by_bucket.values()
    ]
    payloads = [compress(b"".join(records)) for records in records_by_bucket.values()]
    packed_repeats = [compress(_merge_overlapping_ranges(repeats).T.tobytes())] + [
        compress(b"")
    ] * (len(records_by_bucket) - 1)
    columns = [list(records_by_bucket), locations, payloads, packed_repeats]
    return pa.record_batch(columns, ["bucket", "places", "payload", "repeats"])


def _opened(parcels: pa.Table) -> tuple[np.ndarray, bytes, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress

    def read_locations(col_name: str) -> np.ndarray:
        parts = [
            np.frombuffer(decompress(part.as_py()), np.int64)
            for part in parcels[col_name]
        ]
        return np.concatenate([part.reshape(5, -1).T for part in parts])

    payload = b"".join([decompress(part.as_py()) for part in parcels["payload"]])
    return read_locations("places"), payload, read_locations("repeats")
