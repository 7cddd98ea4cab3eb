"""Audit replicas of a WARC collection with Merkle trees.

Each file has its own tree. Leaves are record hashes, each level-0 node hashes the leaves that start in one offset
range, and each higher node hashes its children in order. Nodes are identified by offset, so the trees of two
replicas stay aligned even if one is missing records. Matching roots show that a file is intact; otherwise only the
mismatched branches are traversed down to the records.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.frames import lookup, written
from loanrisk.llm.warc import (
    SPLIT_BYTES,
    list_splits,
    open_file,
    parse_headers,
    scan_extents,
)
from loanrisk.operators.frames import union_all

RANGE_BYTES = 2**16
FAN_OUT = 32

_LEAF_SCHEMA = "replica int, file string, offset long, length long, hash binary, record_id string, url string"


@dataclass(frozen=True)
class MerkleForest:
    """The Merkle trees of all files in all replicas, stored as materialized tables.

    ``levels`` run from the offset ranges up to the roots, each with ``replica``, ``file``, ``node`` and ``hash``.
    """

    replicas: list[str]
    leaves: DataFrame
    levels: list[DataFrame]
    range_bytes: int
    fan_out: int

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        folders: Mapping[str, str],
        range_bytes: int = RANGE_BYTES,
        fan_out: int = FAN_OUT,
        split_bytes: int = SPLIT_BYTES,
    ) -> MerkleForest:
        """Hash every byte of the replicas in ``folders`` (name to path). Large files are split across tasks."""
        if not folders or fan_out < 2 or min(range_bytes, split_bytes) < 1:
            raise ValueError(
                "a forest needs a replica, positive sizes and a fan-out of at least 2"
            )
        splits = union_all(
            list_splits(spark, folder, split_bytes).withColumn(
                "replica", F.lit(replica_index)
            )
            for replica_index, folder in enumerate(folders.values())
        )
        leaves = written(splits.mapInArrow(_hash_records, _LEAF_SCHEMA))
        max_offset = leaves.agg(F.max("offset")).first()[0] or 0
        levels = [
            _build_parent_level(leaves.withColumnRenamed("offset", "node"), range_bytes)
        ]
        while range_bytes * fan_out ** (len(levels) - 1) <= max_offset:
            levels.append(_build_parent_level(levels[-1], fan_out))
        return cls(list(folders), leaves, levels, range_bytes, fan_out)

    def suspect_ranges(self) -> DataFrame:
        """Return the offset ranges in which the replicas differ, as a ``branch`` struct of file and node id."""
        mismatches = self._disagreeing(self.levels[-1])
        for level in reversed(self.levels[:-1]):
            mismatches = self._disagreeing(
                _select_suspect_children(level, mismatches, "node", self.fan_out)
            )
        return mismatches

    def damaged_records(self) -> DataFrame:
        """Find records where a replica differs from the majority. Ties go to the replica listed first.

        Returns ``replica``, ``file``, ``offset``, ``damage``, ``expected_length``, ``found_length``, ``record_id`` and
        ``url``. ``damage`` is ``altered``, ``missing`` or ``unexpected``. If a file is missing, all its records are
        reported as missing. A record with a corrupt start is reported as missing, and the preceding record, which
        absorbs its bytes, as altered. Inserted or deleted bytes shift all later records. Identical or empty replicas
        produce no rows.
        """
        leaves = _select_suspect_children(
            self.leaves, self.suspect_ranges(), "offset", self.range_bytes
        )
        by_replica = F.map_from_entries(
            F.collect_list(
                F.struct("replica", F.struct("hash", "length", "record_id", "url"))
            )
        )
        records = leaves.groupBy("file", "offset").agg(by_replica.alias("found"))
        records = records.withColumn(
            "copies",
            F.array(*(F.col("found")[index] for index in range(len(self.replicas)))),
        )
        votes = F.expr(
            "transform(copies, copy -> size(filter(copies, other -> other.hash <=> copy.hash)))"
        )
        expected = F.get(
            "copies", (F.array_position(votes, F.array_max(votes)) - 1).cast("int")
        )
        copies = records.select(
            "file",
            "offset",
            expected.alias("expected"),
            F.posexplode("copies").alias("n", "copy"),
        )
        damage_sql = "CASE WHEN copy IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unexpected' ELSE 'altered' END"
        return copies.where("NOT copy.hash <=> expected.hash").select(
            F.get(F.lit(self.replicas), "n").alias("replica"),
            "file",
            "offset",
            F.expr(damage_sql).alias("damage"),
            F.col("expected.length").alias("expected_length"),
            F.col("copy.length").alias("found_length"),
            *(
                F.coalesce(f"expected.{name}", f"copy.{name}").alias(name)
                for name in ("record_id", "url")
            ),
        )

    def _disagreeing(self, nodes: DataFrame) -> DataFrame:
        is_mismatch = (F.count("*") < len(self.replicas)) | (
            F.min("hash") != F.max("hash")
        )
        branches = nodes.groupBy(F.struct("file", "node").alias("branch")).agg(
            is_mismatch.alias("differs")
        )
        return written(branches.where("differs").select("branch"))


def audit_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Find damaged records in the replicas in ``folders`` (name to path). See ``MerkleForest.damaged_records``."""
    return MerkleForest.build(spark, folders).damaged_records()


def _hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with open_file(split["path"]) as file:
            extents = list(scan_extents(file, split["start"], split["end"]))
        headers = [parse_headers(extent.head) for extent in extents]
        yield pa.record_batch(
            {
                "replica": pa.array([split["replica"]] * len(extents), pa.int32()),
                "file": pa.array([split["file"]] * len(extents), pa.string()),
                "offset": pa.array([extent.offset for extent in extents], pa.int64()),
                "length": pa.array([extent.length for extent in extents], pa.int64()),
                "hash": pa.array([extent.sha256 for extent in extents], pa.binary()),
                "record_id": pa.array(
                    [fields.get("warc-record-id") for fields in headers], pa.string()
                ),
                "url": pa.array(
                    [fields.get("warc-target-uri") for fields in headers], pa.string()
                ),
            }
        )


def _parent_node_id(child_col: str, fan_out: int) -> Column:
    return F.expr(f"{child_col} DIV {fan_out}").alias("node")


def _build_parent_level(children: DataFrame, fan_out: int) -> DataFrame:
    """Hash each parent's children and their positions in order. A parent has at most ``fan_out`` children."""
    entries = children.withColumn(
        "entry", F.concat(F.lpad(F.hex("node"), 16, "0"), F.hex("hash"))
    )
    hash_input = F.array_join(F.sort_array(F.collect_list("entry")), "")
    parents = entries.groupBy("replica", "file", _parent_node_id("node", fan_out))
    return written(parents.agg(F.unhex(F.sha2(hash_input, 256)).alias("hash")))


def _select_suspect_children(
    children: DataFrame, mismatches: DataFrame, child_col: str, fan_out: int
) -> DataFrame:
    return lookup(
        children.withColumn(
            "branch", F.struct("file", _parent_node_id(child_col, fan_out))
        ),
        mismatches,
        "branch",
    )
