"""Merkle manifests: a root hash for a dataset and an inclusion proof for each row.

Each source has a tree over its rows, and a top-level tree combines their roots (*subroots*). Trees
are evaluated by time-forward processing. Nodes are labelled by level and position, and each sends
its digest to its parent, which always has a later label. Consuming messages from a priority queue
in label order therefore guarantees that a node's inputs are ready, with no lookups. A second pass
in reverse order sends each child its proof suffix.

The queue uses external storage. Messages are written to Parquet, one bucket per *tier* of a few
levels, and Spark sorts each bucket into *blocks*: the subtrees that span the tier. A task holds
only one block's messages in a heap, and messages that leave the tier go to the next bucket. Proofs
are shuffled once per block, never per row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from tillbook.llm.groups import task_count
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import with_row_numbers
from tillbook.schemas import TEXT, build_schema
from tillbook.sources.scratch import materialise

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# One entry per level from leaf to root: the concatenated digests of the left and right siblings.
_PROOF_SCHEMA = ArrayType(build_schema(before=TEXT, after=TEXT))

_Label = tuple[int, int]


def row_digest(columns: Sequence[Column | str] = DOCUMENT_COLUMNS) -> Column:
    """Return the SHA-256 of `columns`, each encoded as `<byte length>:<text>`, or `-` if null."""
    texts = [
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in columns
    ]
    prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in prefixed)), 256)


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
    fan_out: int = 16,
    carry: Mapping[str, Column] | None = None,
    tier_levels: int = 3,
) -> DataFrame:
    """Return `doc_id`, `source`, `leaf` (hash of `columns`), `subroot`, `root` and `proof` per row.

    Leaves are sorted by id within each source, and subroots by source with nulls first. At each
    level, groups of `fan_out` digests (the last may be smaller) are concatenated and hashed until
    one node remains. `carry` defines passthrough columns of simple types, avoiding a later join on
    the proofs. A task holds `fan_out ** tier_levels` rows at a time; `tier_levels` does not affect
    the result.

    Null and empty values hash differently, and texts are never truncated. Rows sharing an id are
    sorted by leaf, null ids sort last, and each duplicate row gets its own leaf. Other columns are
    ignored, and empty input returns an empty result.
    """
    if fan_out < 2 or tier_levels < 1:
        raise ValueError(
            "a tree needs a fan-out of 2 or more, and a tier at least one level"
        )
    carry = carry or {}
    leaves = docs.select(
        F.col("source").cast("string").alias("tree"),
        "doc_id",
        row_digest(columns).alias("digest"),
        *(value.alias(f"carried_{n}") for n, value in enumerate(carry.values())),
    )
    layout = _MerkleBlockLayout(fan_out, tier_levels)
    source_trees = _Forest.sweep_up(
        materialise(leaves, "leaves"), ["doc_id", "digest"], layout
    )
    subroots = source_trees.roots.selectExpr(
        "'' AS tree", "tree IS NOT NULL AS is_named", "tree AS source", "digest"
    )
    top_tree = _Forest.sweep_up(subroots, ["is_named", "source"], layout)

    empty_proof = F.array().cast(_PROOF_SCHEMA).alias("proof")
    root_message = top_tree.roots.select(
        "tree", F.col("digest").alias("root"), empty_proof
    )
    subroot_messages = top_tree.sweep_down(root_message).selectExpr(
        "source AS tree", "digest AS subroot", "root", "proof"
    )
    return source_trees.sweep_down(subroot_messages).select(
        "doc_id",
        F.col("tree").alias("source"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof",
        *(F.col(f"carried_{n}").alias(name) for n, name in enumerate(carry)),
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered by level and then left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
) -> DataFrame:
    """Check each row's manifest proof against `root`, returning `doc_id` and `verified`.

    Only `root` has to be trusted. `docs` may be any subset of the dataset. Modified rows, added
    rows and rows with altered proofs fail verification. Proofs are evaluated before any shuffle.
    """
    valid = manifest.where(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == root
    ).select("leaf")
    valid = materialise(
        valid.distinct().withColumn("verified", F.lit(True)), "proven-leaves"
    )
    leaves = materialise(
        docs.select("doc_id", row_digest(columns).alias("leaf")), "leaves"
    )
    return lookup(leaves, valid, "leaf").selectExpr(
        "doc_id", "verified IS TRUE AS verified"
    )


def diff_manifests(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each `doc_id` whose rows differ between two stored manifests, with its `change` type.

    `change` is 'added', 'removed', or 'changed' if both `rows_added` and `rows_removed` are
    nonzero. Unlike an inclusion proof, this also detects missing and duplicated rows. Leaves of
    sources with an unchanged subroot are never shuffled. Null ids are treated as a single id, and
    either manifest may be empty.
    """
    columns = ["source", "subroot", "doc_id", "leaf"]
    combined = before.selectExpr(*columns, "-1 AS side").union(
        after.selectExpr(*columns, "1")
    )
    trees = combined.groupBy("source", "subroot").agg(
        F.expr("min(side) = max(side) AS differs")
    )
    changed = materialise(
        trees.where("differs").select("subroot").distinct(), "changed-trees"
    )
    return (
        lookup(combined, changed, "subroot", "left_semi")
        .groupBy("doc_id", "source", "leaf")
        .agg(F.sum("side").alias("gain"))
        .where("gain != 0")
        .groupBy("doc_id")
        .agg(
            F.expr("sum(greatest(gain, 0)) AS rows_added"),
            F.expr("sum(greatest(-gain, 0)) AS rows_removed"),
        )
        .selectExpr(
            "*",
            "CASE WHEN rows_removed = 0 THEN 'added' WHEN rows_added = 0 THEN 'removed'"
            " ELSE 'changed' END AS change",
        )
    )


@dataclass(frozen=True)
class _MerkleBlockLayout:
    """Bottom-up and top-down passes over a block. Levels and positions start at 0 in each block."""

    fan_out: int
    levels: int

    @property
    def block_nodes(self) -> int:
        return self.fan_out**self.levels

    def send_up(self, nodes: pa.Table) -> pa.Table:
        """Return the block's root digest as a single message for the next tier."""
        _, digest, _ = self._forward(nodes)
        root = (
            nodes.select(["tree", "block"])
            .slice(0, 1)
            .rename_columns(["tree", "position"])
        )
        return root.append_column("digest", pa.array([digest]))

    def proofs(
        self, nodes: pa.Table, suffix: list[tuple[str, str]]
    ) -> list[list[tuple[str, str]]]:
        """Build the proof for each node in a block, given the block root's proof as `suffix`."""
        (level, position), _, children = self._forward(nodes)
        queue = [(-level, -position, suffix)]
        proofs_by_position = {}
        while queue:
            neg_level, neg_position, suffix = heappop(queue)
            if not neg_level:
                proofs_by_position[-neg_position] = suffix
                continue
            child_digests = children[-neg_level, -neg_position]
            for i in range(len(child_digests)):
                step = "".join(child_digests[:i]), "".join(child_digests[i + 1 :])
                child = neg_level + 1, neg_position * self.fan_out - i
                heappush(queue, (*child, [step, *suffix]))
        return [proofs_by_position[position] for position in self._positions(nodes)]

    def _forward(self, nodes: pa.Table) -> tuple[_Label, str, dict[_Label, list[str]]]:
        """Return the block root's label and digest, and the child digests of each parent."""
        digests = nodes["digest"].to_pylist()
        top_level = self._top_level(nodes)
        queue = [
            self._to_parent((0, i), leaf)
            for i, leaf in zip(self._positions(nodes), digests)
        ]
        heapify(queue)
        label, digest, children = (0, 0), digests[0], {}
        while label[0] < top_level:
            label = queue[0][0]
            children[label] = child_digests = []
            while queue and queue[0][0] == label:
                child_digests.append(heappop(queue)[-1])
            digest = sha256("".join(child_digests).encode()).hexdigest()
            heappush(queue, self._to_parent(label, digest))
        return label, digest, children

    def _to_parent(self, child: _Label, digest: str) -> tuple[_Label, int, str]:
        level, position = child
        return (level + 1, position // self.fan_out), position, digest

    def _top_level(self, nodes: pa.Table) -> int:
        """Return the block height. A partial first block is a whole tree and may be shorter."""
        if nodes["block"][0].as_py():
            return self.levels
        return next(
            level
            for level in range(self.levels + 1)
            if self.fan_out**level >= len(nodes)
        )

    def _positions(self, nodes: pa.Table) -> list[int]:
        return (nodes["position"].to_numpy() % self.block_nodes).tolist()


@dataclass(frozen=True)
class _Forest:
    """Merkle trees after the bottom-up pass: each tier's bucket and task count, and the roots."""

    shape: _MerkleBlockLayout
    tiers: list[tuple[DataFrame, int]]
    roots: DataFrame

    @classmethod
    def sweep_up(
        cls, leaves: DataFrame, order: list[str], layout: _MerkleBlockLayout
    ) -> "_Forest":
        """Build each `tree` from the `digest` of its materialised leaves, sorted by `order`."""
        sizes = leaves.groupBy("tree").count()
        n_trees, total, max_leaves = sizes.agg(
            F.count("*"), F.sum("count"), F.max("count")
        ).head()
        messages = with_row_numbers(leaves, order, "position", per=["tree"])
        messages = messages.withColumn("position", F.col("position") - 1)
        tiers, span = [], 1
        while not tiers or span < (max_leaves or 0):
            span *= layout.block_nodes
            block = F.expr(f"position DIV {layout.block_nodes}")
            bucket = materialise(messages.withColumn("block", block), "merkle-queue")
            tiers.append(
                (
                    bucket,
                    task_count(leaves.sparkSession, n_trees + (total or 0) // span),
                )
            )
            messages = _blocks(*tiers[-1]).applyInArrow(
                lambda nodes: layout.send_up(nodes),
                "tree string, position long, digest string",
            )
        return cls(
            layout, tiers, materialise(messages.drop("position"), "merkle-roots")
        )

    def sweep_down(self, root_messages: DataFrame) -> DataFrame:
        """Return each leaf with its `proof` and its tree's other columns from `root_messages`."""
        layout = self.shape
        proof_type = to_arrow_type(_PROOF_SCHEMA)
        inherited = root_messages.drop("tree", "proof").schema

        def attach_proofs(nodes: pa.Table, message: pa.Table) -> pa.Table:
            suffix = [tuple(step.values()) for step in message["proof"][0].as_py()]
            for name in inherited.names:
                nodes = nodes.append_column(
                    name, pa.repeat(message[name][0], len(nodes))
                )
            return nodes.append_column(
                "proof", pa.array(layout.proofs(nodes, suffix), proof_type)
            )

        messages = root_messages.withColumn("position", F.lit(0).cast("long"))
        for bucket, tasks in reversed(self.tiers):
            suffixes = messages.selectExpr(
                "tree", "position AS block", *inherited.names, "proof"
            )
            schema = build_schema([*bucket.schema, *inherited], proof=_PROOF_SCHEMA)
            grouped = _blocks(bucket.toDF(*bucket.columns), tasks).cogroup(
                _blocks(suffixes, tasks)
            )
            messages = grouped.applyInArrow(attach_proofs, schema)
        return messages


def _blocks(messages: DataFrame, num_partitions: int) -> GroupedData:
    """Group by block with a fixed partition count, as blocks are small until proofs are added."""
    return messages.repartition(num_partitions, "tree", "block").groupBy(
        "tree", "block"
    )
